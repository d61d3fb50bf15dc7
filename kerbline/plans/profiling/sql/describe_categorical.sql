-- uses: accident_columns, accident_text_counts
SELECT column_name, coalesce(sum(c.n) FILTER (value IS NOT NULL), 0)::BIGINT AS n, count(value) AS distinct_values,
       first(value ORDER BY c.n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(c.n) FILTER (value IS NOT NULL), 0) AS top_count
FROM accident_columns LEFT JOIN accident_text_counts c USING (column_name)
WHERE data_type = 'string' GROUP BY column_name
