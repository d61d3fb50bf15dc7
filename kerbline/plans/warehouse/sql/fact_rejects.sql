-- uses: merge_accidents_roads
WITH faults AS (
    SELECT seq, point_id, crash_year IS NULL AS bad_date, coalesce(crash_hour NOT BETWEEN 0 AND 23, true) AS bad_hour,
           (weather_condition || traffic_control_device || first_crash_type || prim_contributory_cause
            || most_severe_injury) IS NULL AS blank_label,
           oneway_bin IS NULL AS unknown_oneway
    FROM merge_accidents_roads
)
SELECT seq, point_id,
       CASE WHEN bad_date THEN 'bad_date' WHEN bad_hour THEN 'bad_hour' WHEN blank_label THEN 'blank_label'
            ELSE 'unknown_oneway' END AS reason,
       bad_date, bad_hour, blank_label, unknown_oneway
FROM faults WHERE bad_date OR bad_hour OR blank_label OR unknown_oneway
