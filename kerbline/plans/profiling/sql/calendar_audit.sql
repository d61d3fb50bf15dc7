-- uses: readable_accidents
SELECT seq, crash_time,
       CASE WHEN crash_hour BETWEEN 0 AND 23 THEN crash_time::DATE + to_hours(crash_hour) END AS hour_time,
       crash_hour = hour(crash_time) AS hour_agrees, crash_day_of_week = dayofweek(crash_time) + 1 AS weekday_agrees
FROM readable_accidents
