-- uses: checked_messages
WITH usable AS (
    SELECT sent_at::DATE AS sent_day, CASE WHEN reason IS NULL THEN message END AS message FROM checked_messages
), members AS (
    SELECT sent_day, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.type)
           END AS json_type,
           CASE WHEN field IN ('weather_condition', 'traffic_control_device', 'first_crash_type',
                               'prim_contributory_cause', 'most_severe_injury', 'lighting_condition', 'alignment',
                               'road_name', 'highway', 'surface', 'lit', 'oneway', 'maxspeed') THEN 'string'
                WHEN field IN ('row_id', 'crash_year', 'crash_month_num', 'crash_day', 'crash_hour',
                               'crash_day_of_week', 'num_units', 'lit_bin', 'oneway_bin', 'maxspeed_kmh') THEN 'number'
           END AS declared
    FROM usable, json_each(message) AS member
)
SELECT sent_day, field, json_type, count(*) AS messages,
       CASE WHEN declared IS NULL THEN 'unknown_field' WHEN json_type = 'null' THEN 'missing'
            WHEN json_type = declared THEN 'as_declared' ELSE 'wrong_type' END AS finding
FROM members GROUP BY ALL
