-- uses: readable_accidents
WITH conditions AS (
    SELECT coalesce(weather_condition, 'NAN') AS weather_condition,
           coalesce(traffic_control_device, 'NAN') AS traffic_control_device,
           coalesce(first_crash_type, 'NAN') AS first_crash_type,
           coalesce(prim_contributory_cause, 'NAN') AS prim_contributory_cause,
           coalesce(clean_lighting, 'NAN') AS lighting_condition, coalesce(clean_alignment, 'NAN') AS alignment, severe
    FROM readable_accidents
), subsets AS (
    SELECT * EXCLUDE (severe),
           [weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
            lighting_condition, alignment] AS fixed,
           list_count(fixed)::INT AS set_size, count(*) AS accident_count, avg(severe::INT) AS severe_share
    FROM conditions
    GROUP BY CUBE (weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
                   lighting_condition, alignment)
)
SELECT * EXCLUDE (fixed) FROM subsets
WHERE set_size > 0 AND NOT list_contains(fixed, 'NAN') AND 100 * accident_count >= (SELECT count(*) FROM accidents)
