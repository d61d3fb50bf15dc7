SELECT id_fact, crash_date, num_units, weather.label_text AS weather_condition,
       control.label_text AS traffic_control_device, crash.label_text AS first_crash_type,
       cause.label_text AS prim_contributory_cause, injury.label_text AS most_severe_injury,
       road_name, highway_type, surface, maxspeed_kmh, lit, oneway,
       crash_year, crash_month_num, crash_day, crash_hour, crash_day_of_week
FROM (SELECT DISTINCT * FROM stored_facts)
LEFT JOIN stored_labels weather ON weather.label_id = weather_id
LEFT JOIN stored_labels control ON control.label_id = traffic_control_id
LEFT JOIN stored_labels crash ON crash.label_id = crash_type_id
LEFT JOIN stored_labels cause ON cause.label_id = cause_id
LEFT JOIN stored_labels injury ON injury.label_id = injury_severity_id
LEFT JOIN stored_roads USING (road_id)
LEFT JOIN stored_times USING (time_id)
