-- uses: readable_accidents
WITH candidates AS (
    SELECT road_name, row_number() OVER (ORDER BY min(point_id)) - 1 AS lot
    FROM road_points WHERE road_name IS NOT NULL GROUP BY road_name
), drawn AS (
    SELECT * EXCLUDE (road_name), ('0x' || md5('42:' || seq)[:8])::BIGINT % (SELECT count(*) FROM candidates) AS lot
    FROM readable_accidents
)
SELECT seq, year(crash_time)::INT AS crash_year, month(crash_time)::INT AS crash_month_num,
       day(crash_time)::INT AS crash_day, crash_hour, crash_day_of_week, weather_condition,
       traffic_control_device, first_crash_type, prim_contributory_cause, most_severe_injury, num_units,
       lighting_condition, alignment, road_name
FROM drawn JOIN candidates USING (lot)
