WITH kinds(place, dim_name) AS (
    VALUES (1, 'most_severe_injury'), (2, 'weather_condition'), (3, 'traffic_control_device'),
           (4, 'first_crash_type'), (5, 'prim_contributory_cause')
), redirects AS (
    SELECT place, label_id AS id, min(label_id) OVER (PARTITION BY dim_name, label_text) AS lowest
    FROM stored_labels JOIN kinds USING (dim_name)
    UNION ALL
    SELECT 6, road_id,
           min(road_id) OVER (PARTITION BY road_name, highway_type, surface, maxspeed_kmh, lit, oneway)
    FROM stored_roads
    UNION ALL
    SELECT 7, time_id,
           min(time_id) OVER (PARTITION BY crash_year, crash_month_num, crash_day, crash_hour, crash_day_of_week)
    FROM stored_times
), facts AS (
    SELECT DISTINCT id_fact, crash_date, num_units,
           [injury_severity_id, weather_id, traffic_control_id, crash_type_id, cause_id, road_id, time_id] AS old
    FROM stored_facts
), redirected AS (
    SELECT id_fact, crash_date, num_units, old, list(lowest ORDER BY place) AS new
    FROM (SELECT *, generate_subscripts(old, 1) AS place, unnest(old) AS id FROM facts)
    LEFT JOIN redirects USING (place, id) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN list_count(new) < 7 THEN 'broken' WHEN new = old THEN 'kept' ELSE 'repointed' END AS status,
           CASE WHEN status = 'broken' THEN old ELSE new END AS ids
    FROM redirected
)
SELECT id_fact, crash_date, num_units, ids[1] AS injury_severity_id, ids[2] AS weather_id,
       ids[3] AS traffic_control_id, ids[4] AS crash_type_id, ids[5] AS cause_id, ids[6] AS road_id,
       ids[7] AS time_id, status
FROM judged
