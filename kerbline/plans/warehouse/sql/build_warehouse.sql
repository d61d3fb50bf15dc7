-- uses: merge_accidents_roads
WITH accepted AS (
    SELECT *, row_number() OVER (ORDER BY seq, point_id) AS id_fact
    FROM merge_accidents_roads
    WHERE crash_year IS NOT NULL AND crash_hour BETWEEN 0 AND 23
      AND (weather_condition || traffic_control_device || first_crash_type || prim_contributory_cause
           || most_severe_injury) IS NOT NULL
), firsts AS (
    SELECT *,
           min(id_fact) OVER (PARTITION BY most_severe_injury) AS first_injury,
           min(id_fact) OVER (PARTITION BY weather_condition) AS first_weather,
           min(id_fact) OVER (PARTITION BY traffic_control_device) AS first_control,
           min(id_fact) OVER (PARTITION BY first_crash_type) AS first_type,
           min(id_fact) OVER (PARTITION BY prim_contributory_cause) AS first_cause,
           min(id_fact) OVER (PARTITION BY road_name, highway, surface, maxspeed_kmh, lit_bin, oneway_bin)
               AS first_road,
           min(id_fact) OVER (PARTITION BY crash_year, crash_month_num, crash_day, crash_hour, crash_day_of_week)
               AS first_time
    FROM accepted
)
SELECT id_fact, make_timestamp(crash_year, crash_month_num, crash_day, crash_hour, 0, 0) AS crash_date, num_units,
       dense_rank() OVER (ORDER BY first_injury) AS injury_severity_id,
       dense_rank() OVER (ORDER BY first_weather) AS weather_id,
       dense_rank() OVER (ORDER BY first_control) AS traffic_control_id,
       dense_rank() OVER (ORDER BY first_type) AS crash_type_id,
       dense_rank() OVER (ORDER BY first_cause) AS cause_id,
       dense_rank() OVER (ORDER BY first_road) AS road_id,
       dense_rank() OVER (ORDER BY first_time) AS time_id,
       weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause, most_severe_injury,
       road_name, highway AS highway_type, surface, maxspeed_kmh, lit_bin = 1 AS lit, oneway_bin = 1 AS oneway,
       crash_day_of_week
FROM firsts
