-- uses: accident_columns, accident_numbers, accident_text_counts
WITH missing AS (
    SELECT column_name, count(seq) AS n FROM accident_numbers WHERE value IS NULL GROUP BY column_name
    UNION ALL SELECT column_name, n FROM accident_text_counts WHERE value IS NULL
)
SELECT column_name, position, data_type, CASE data_type WHEN 'string' THEN 'text' ELSE 'numeric' END AS kind,
       (SELECT count(*) FROM accidents) AS row_count, (count(*) OVER ())::INT AS column_count, coalesce(n, 0) AS nulls
FROM accident_columns LEFT JOIN missing USING (column_name)
