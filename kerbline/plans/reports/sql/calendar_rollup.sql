-- uses: flatten_star
SELECT ['day', 'month', 'year', 'all'][1 + bit_count(grouping(crash_year, crash_month_num, crash_day))] AS grain,
       crash_year, crash_month_num, crash_day, count(*) AS facts,
       count(*) FILTER (most_severe_injury IN ('SERIOUS', 'FATAL')) AS severe_count,
       coalesce(sum(num_units), 0)::BIGINT AS units
FROM flatten_star GROUP BY ROLLUP (crash_year, crash_month_num, crash_day) HAVING facts > 0
