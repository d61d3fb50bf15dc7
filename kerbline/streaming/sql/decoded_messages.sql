-- uses: checked_messages
WITH usable AS (
    SELECT message_id, sent_at, CASE WHEN reason IS NULL THEN message END AS message
    FROM checked_messages WHERE reason IS NULL
), members AS (
    SELECT message_id, sent_at,
           [CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
            FOR member IN json_extract(message, [
                'weather_condition', 'traffic_control_device', 'first_crash_type', 'prim_contributory_cause',
                'most_severe_injury', 'lighting_condition', 'alignment', 'road_name', 'highway', 'surface', 'lit',
                'oneway', 'maxspeed'])] AS texts,
           [try_cast(regexp_extract(member::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
            FOR member IN json_extract(message, [
                'row_id', 'crash_year', 'crash_month_num', 'crash_day', 'crash_hour', 'crash_day_of_week',
                'num_units', 'lit_bin', 'oneway_bin'])] AS wholes,
           [try_cast(whole AS INT) FOR whole IN wholes] AS ints,
           try_cast(json_extract(message, 'maxspeed_kmh')::VARCHAR AS DOUBLE) AS maxspeed_kmh
    FROM usable
)
SELECT message_id, wholes[1] AS row_id, ints[2] AS crash_year, ints[3] AS crash_month_num, ints[4] AS crash_day,
       ints[5] AS crash_hour, ints[6] AS crash_day_of_week, texts[1] AS weather_condition,
       texts[2] AS traffic_control_device, texts[3] AS first_crash_type, texts[4] AS prim_contributory_cause,
       texts[5] AS most_severe_injury, ints[7] AS num_units, texts[6] AS lighting_condition, texts[7] AS alignment,
       texts[8] AS road_name, texts[9] AS highway, texts[10] AS surface, texts[11] AS lit, texts[12] AS oneway,
       texts[13] AS maxspeed, maxspeed_kmh, ints[8] AS lit_bin, ints[9] AS oneway_bin, sent_at,
       CASE WHEN crash_year BETWEEN 1 AND 9999 THEN try(make_date(crash_year, crash_month_num, crash_day))
       END AS accident_day,
       CASE WHEN crash_hour BETWEEN 0 AND 23 THEN accident_day + to_hours(crash_hour) END AS hour_time
FROM members
