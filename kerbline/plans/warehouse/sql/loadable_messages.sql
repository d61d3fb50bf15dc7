-- The messages that the warehouse accepts, with the values that their facts lead to.
-- uses: decoded_messages
SELECT message_id, hour_time AS crash_date, num_units, weather_condition, traffic_control_device, first_crash_type,
       prim_contributory_cause, most_severe_injury, road_name, highway AS highway_type, surface, maxspeed_kmh,
       CASE lit_bin WHEN 1 THEN true WHEN 0 THEN false END AS lit,
       CASE oneway_bin WHEN 1 THEN true WHEN 0 THEN false END AS oneway, crash_day_of_week
FROM decoded_messages
WHERE hour_time IS NOT NULL
  AND (weather_condition || traffic_control_device || first_crash_type || prim_contributory_cause
       || most_severe_injury) IS NOT NULL
