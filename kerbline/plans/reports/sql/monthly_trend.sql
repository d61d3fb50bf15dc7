-- uses: readable_accidents
WITH counts AS (
    SELECT first_crash_type, date_trunc('month', crash_time)::DATE AS month_start, count(*) AS seen
    FROM readable_accidents WHERE crash_time IS NOT NULL AND first_crash_type IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT first_crash_type,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM counts))::DATE
               AS month_start
    FROM (SELECT DISTINCT first_crash_type FROM counts)
)
SELECT first_crash_type, month_start, coalesce(seen, 0) AS n,
       CASE WHEN row_number() OVER history >= 12 THEN avg(n) OVER (history ROWS 11 PRECEDING) END AS mean_12,
       n / nullif(lag(n, 12) OVER history, 0) AS year_ratio
FROM grid LEFT JOIN counts USING (first_crash_type, month_start)
WINDOW history AS (PARTITION BY first_crash_type ORDER BY month_start)
