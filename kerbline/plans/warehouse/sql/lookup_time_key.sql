-- uses: accident_calendar
SELECT seq, min(time_id) AS time_id,
       make_timestamp(crash_year, crash_month_num, crash_day, crash_hour, 0, 0) AS hour_time
FROM accident_calendar a JOIN stored_times t USING (crash_year, crash_month_num, crash_day, crash_hour)
WHERE a.crash_day_of_week IS NOT DISTINCT FROM t.crash_day_of_week GROUP BY ALL
