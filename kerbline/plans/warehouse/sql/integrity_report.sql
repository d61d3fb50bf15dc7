WITH kinds(subject, dim_name, max_length) AS (
    VALUES ('injury_severity_id', 'most_severe_injury', 100), ('weather_id', 'weather_condition', 100),
           ('traffic_control_id', 'traffic_control_device', 100), ('crash_type_id', 'first_crash_type', 100),
           ('cause_id', 'prim_contributory_cause', 255), ('road_id', NULL, NULL), ('time_id', NULL, NULL)
), known AS (
    SELECT subject, label_id AS id FROM stored_labels JOIN kinds USING (dim_name)
    UNION ALL SELECT 'road_id', road_id FROM stored_roads
    UNION ALL SELECT 'time_id', time_id FROM stored_times
), broken AS (
    FROM (FROM stored_facts UNPIVOT INCLUDE NULLS (id FOR subject IN (
        injury_severity_id, weather_id, traffic_control_id, crash_type_id, cause_id, road_id, time_id)))
    ANTI JOIN known USING (subject, id)
)
SELECT 'orphan_key' AS check_name, subject, count(id) AS violations
FROM kinds LEFT JOIN broken USING (subject) GROUP BY subject
UNION ALL SELECT 'null_key', subject, count(id_fact) - count(id)
          FROM kinds LEFT JOIN broken USING (subject) GROUP BY subject
UNION ALL SELECT 'duplicate_id', 'stored_labels', count(*) - count(DISTINCT label_id) FROM stored_labels
UNION ALL SELECT 'duplicate_id', 'stored_roads', count(*) - count(DISTINCT road_id) FROM stored_roads
UNION ALL SELECT 'duplicate_id', 'stored_times', count(*) - count(DISTINCT time_id) FROM stored_times
UNION ALL SELECT 'duplicate_id', 'stored_facts', count(*) - count(DISTINCT id_fact) FROM stored_facts
UNION ALL SELECT 'duplicate_natural_key', 'stored_labels', count(*) - count(DISTINCT (dim_name, label_text))
          FROM stored_labels
UNION ALL
SELECT 'duplicate_natural_key', 'stored_roads',
       count(*) - count(DISTINCT (road_name, highway_type, surface, maxspeed_kmh, lit, oneway))
FROM stored_roads
UNION ALL
SELECT 'duplicate_natural_key', 'stored_times',
       count(*) - count(DISTINCT (crash_year, crash_month_num, crash_day, crash_hour, crash_day_of_week))
FROM stored_times
UNION ALL
SELECT 'too_long', dim_name, count(*) FILTER (length(label_text) > max_length)
FROM kinds LEFT JOIN stored_labels USING (dim_name) WHERE dim_name IS NOT NULL GROUP BY dim_name
UNION ALL SELECT 'too_long', 'road_name', count(*) FROM stored_roads WHERE length(road_name) > 255
UNION ALL SELECT 'too_long', 'highway_type', count(*) FROM stored_roads WHERE length(highway_type) > 50
UNION ALL SELECT 'too_long', 'surface', count(*) FROM stored_roads WHERE length(surface) > 50
