-- uses: accident_numbers
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN') AS r
FROM accident_numbers a JOIN accident_numbers b ON a.seq IS NOT DISTINCT FROM b.seq GROUP BY column_a, column_b
