-- uses: decoded_messages
SELECT message_id, panel, value
FROM (SELECT message_id, COLUMNS(* EXCLUDE (message_id))::VARCHAR FROM decoded_messages)
UNPIVOT (value FOR panel IN (weather_condition, lighting_condition, alignment, first_crash_type,
                             prim_contributory_cause, most_severe_injury, crash_hour, crash_day_of_week))
