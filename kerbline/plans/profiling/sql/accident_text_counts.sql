SELECT column_name, value, count(*) AS n
FROM accidents UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    crash_date, weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
    most_severe_injury, lighting_condition, alignment, road_name, remarks))
GROUP BY column_name, value
