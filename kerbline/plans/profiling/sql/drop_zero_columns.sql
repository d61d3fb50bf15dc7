-- uses: accident_columns, accident_numbers
SELECT column_name, count(*) FILTER (value = 0) AS zeros,
       zeros = count(*) AND column_name NOT IN ('crash_hour', 'crash_day_of_week', 'num_units') AS dropped
FROM accident_columns LEFT JOIN accident_numbers USING (column_name) WHERE column_name <> 'seq' GROUP BY column_name
UNION ALL SELECT 'seq', count(*), false FROM accidents WHERE seq = 0
