-- uses: readable_accidents
SELECT seq, year(crash_time)::INT AS crash_year, month(crash_time)::INT AS crash_month_num,
       day(crash_time)::INT AS crash_day, crash_hour, crash_day_of_week
FROM readable_accidents WHERE crash_time IS NOT NULL AND crash_hour BETWEEN 0 AND 23
