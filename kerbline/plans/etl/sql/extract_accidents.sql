-- uses: delivery_lines
WITH records AS (
    SELECT *, [try_cast(regexp_extract(cell, '^(-?\d+)(\.0+)?$', 1) AS INT) FOR cell IN cells] AS numbers
    FROM delivery_lines WHERE kind = 'record' AND missing = []
)
SELECT line_id,
       cells[list_position(header, 'crash_date')] AS crash_date,
       numbers[list_position(header, 'crash_hour')] AS crash_hour,
       numbers[list_position(header, 'crash_day_of_week')] AS crash_day_of_week,
       cells[list_position(header, 'weather_condition')] AS weather_condition,
       cells[list_position(header, 'traffic_control_device')] AS traffic_control_device,
       cells[list_position(header, 'first_crash_type')] AS first_crash_type,
       cells[list_position(header, 'prim_contributory_cause')] AS prim_contributory_cause,
       numbers[list_position(header, 'num_units')] AS num_units,
       cells[list_position(header, 'most_severe_injury')] AS most_severe_injury
FROM records
