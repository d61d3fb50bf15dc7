-- uses: readable_accidents
WITH faults AS (
    SELECT seq, [weather_condition, traffic_control_device, first_crash_type, most_severe_injury] AS short_labels,
           [crash_time IS NULL,
            coalesce(crash_hour, -1) NOT BETWEEN 0 AND 23,
            coalesce(crash_day_of_week, 0) NOT BETWEEN 1 AND 7,
            crash_hour <> hour(crash_time),
            crash_day_of_week <> dayofweek(crash_time) + 1,
            coalesce(num_units, 0) NOT BETWEEN 1 AND 50,
            len([label FOR label IN list_append(short_labels, prim_contributory_cause) IF label <> 'NAN']) < 5,
            list_max([length(label) FOR label IN short_labels]) > 100 OR length(prim_contributory_cause) > 255,
            most_severe_injury NOT IN ('NAN', 'NO INJURY', 'POSSIBLE', 'MINOR', 'SERIOUS', 'FATAL')] AS broken
    FROM readable_accidents
), rules(place, rule) AS (
    VALUES (1, 'date_is_real'), (2, 'hour_in_range'), (3, 'weekday_in_range'), (4, 'hour_fits_date'),
           (5, 'weekday_fits_date'), (6, 'units_plausible'), (7, 'labels_filled'), (8, 'labels_fit'),
           (9, 'injury_on_scale')
)
SELECT rule, count(*) FILTER (broken[place]) AS violations, violations / count(*) AS share,
       min(seq) FILTER (broken[place]) AS first_seq, share > 0.2 AS blocks
FROM rules LEFT JOIN faults ON true GROUP BY rule
