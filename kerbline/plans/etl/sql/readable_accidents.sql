-- The accidents with their parsed time, and all seven categories in cleaned form.
WITH cleaned AS (
    SELECT *,
           [coalesce(upper(regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), 'NAN')
            FOR label IN [weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
                          most_severe_injury, lighting_condition, alignment]] AS labels
    FROM accidents
)
SELECT * EXCLUDE (labels) REPLACE (
           nullif(labels[1], '') AS weather_condition,
           nullif(labels[2], '') AS traffic_control_device,
           nullif(labels[3], '') AS first_crash_type,
           nullif(labels[4], '') AS prim_contributory_cause,
           nullif(labels[5], '') AS most_severe_injury),
       nullif(labels[6], '') AS clean_lighting,
       nullif(labels[7], '') AS clean_alignment,
       labels[5] IN ('SERIOUS', 'FATAL') AS severe,
       CASE WHEN regexp_full_match(crash_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(crash_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(crash_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p')
       END AS crash_time
FROM cleaned
