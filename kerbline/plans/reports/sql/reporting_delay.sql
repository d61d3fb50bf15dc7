-- uses: readable_accidents
WITH dated AS (
    SELECT crash_time, (row_number() OVER (ORDER BY seq) - 1) // 15 AS block
    FROM readable_accidents WHERE crash_time IS NOT NULL
), filing AS (
    SELECT block + 1 AS next_block, quantile_disc(crash_time::DATE, 0.5) AS filed FROM dated GROUP BY block
), delays AS (
    SELECT crash_time, filed - crash_time::DATE AS days FROM dated LEFT JOIN filing ON block = next_block
)
SELECT date_trunc('month', crash_time)::DATE AS month_start, count(*) AS reports,
       count(*) FILTER (days > 7) AS late_reports, avg(days) FILTER (days > 7) AS mean_days_late,
       max(days) FILTER (days > 7) AS max_days_late
FROM delays GROUP BY month_start
