-- uses: loadable_messages
WITH earlier AS (
    SELECT 'dim_' || replace(dim_name, 'most_severe_injury', 'injury_severity') AS table_name, count(*) AS n
    FROM stored_labels GROUP BY dim_name
    UNION ALL SELECT 'dim_road', count(*) FROM stored_roads
    UNION ALL SELECT 'dim_time', count(*) FROM stored_times
    UNION ALL SELECT 'fact_accidents', count(*) FROM stored_facts
), sizes AS (
    SELECT count(DISTINCT most_severe_injury) AS dim_injury_severity,
           count(DISTINCT weather_condition) AS dim_weather_condition,
           count(DISTINCT traffic_control_device) AS dim_traffic_control_device,
           count(DISTINCT first_crash_type) AS dim_first_crash_type,
           count(DISTINCT prim_contributory_cause) AS dim_prim_contributory_cause,
           count(DISTINCT (road_name, highway_type, surface, maxspeed_kmh, lit, oneway)) AS dim_road,
           count(DISTINCT (crash_date, crash_day_of_week)) AS dim_time,
           count(*) AS fact_accidents
    FROM loadable_messages
)
SELECT table_name, coalesce(n, 0) AS rows_before, rows_after, nullif(rows_after, 0) AS max_id
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE rows_after) LEFT JOIN earlier USING (table_name)
