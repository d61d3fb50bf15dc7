-- uses: readable_accidents
SELECT seq,
       min(label_id) FILTER (dim_name = 'most_severe_injury') AS injury_severity_id,
       min(label_id) FILTER (dim_name = 'weather_condition') AS weather_id,
       min(label_id) FILTER (dim_name = 'traffic_control_device') AS traffic_control_id,
       min(label_id) FILTER (dim_name = 'first_crash_type') AS crash_type_id,
       min(label_id) FILTER (dim_name = 'prim_contributory_cause') AS cause_id,
       num_units
FROM (FROM readable_accidents UNPIVOT (label_text FOR dim_name IN (
    weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause, most_severe_injury)))
JOIN stored_labels USING (dim_name, label_text)
GROUP BY seq, num_units HAVING count(DISTINCT dim_name) = 5
