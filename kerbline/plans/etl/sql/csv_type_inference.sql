-- uses: delivery_lines
WITH columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM delivery_headers
), cells AS (
    SELECT columns.*, line_id, cells[position] AS cell
    FROM columns LEFT JOIN (FROM delivery_lines WHERE kind = 'record') USING (file_id)
)
SELECT file_id, position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'empty'
           WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(line_id) - count(cell) AS nulls
FROM cells GROUP BY file_id, position, column_name
