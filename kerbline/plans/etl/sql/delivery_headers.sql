-- uses: delivery_fields
SELECT file_id, coalesce(fields, []) AS header,
       ['crash_date', 'crash_day_of_week', 'crash_hour', 'first_crash_type', 'most_severe_injury', 'num_units',
        'prim_contributory_cause', 'traffic_control_device', 'weather_condition'] AS required,
       [name FOR name IN required IF NOT list_contains(header, name)] AS missing
FROM delivery_fields WHERE is_header
