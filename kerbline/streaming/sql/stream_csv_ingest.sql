-- uses: extract_accidents
WITH cleaned AS (
    SELECT *,
           [nullif(coalesce(upper(regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), 'NAN'), '')
            FOR label IN [weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
                          most_severe_injury]] AS labels
    FROM extract_accidents JOIN accident_lines USING (line_id)
)
SELECT line_id, file_id,
       CASE WHEN regexp_full_match(crash_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(crash_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(crash_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p')
       END AS crash_time,
       labels[1] AS weather_condition, labels[2] AS traffic_control_device, labels[3] AS first_crash_type,
       labels[4] AS prim_contributory_cause, labels[5] AS most_severe_injury, num_units
FROM cleaned
