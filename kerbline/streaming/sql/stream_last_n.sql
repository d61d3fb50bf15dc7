-- uses: decoded_messages
SELECT message_id, (row_number() OVER (ORDER BY message_id))::INT AS position,
       row_number() OVER (ORDER BY message_id DESC) <= 100 AS in_table, road_name, crash_hour, crash_day_of_week,
       weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause, most_severe_injury,
       num_units
FROM (FROM decoded_messages ORDER BY message_id DESC LIMIT 500)
