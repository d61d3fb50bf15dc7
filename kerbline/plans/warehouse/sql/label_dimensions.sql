-- uses: readable_accidents
SELECT dim_name, label_text, row_number() OVER (PARTITION BY dim_name ORDER BY min(seq)) AS label_id,
       min(seq) AS first_seq
FROM readable_accidents UNPIVOT (label_text FOR dim_name IN (
    weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause, most_severe_injury))
GROUP BY dim_name, label_text
