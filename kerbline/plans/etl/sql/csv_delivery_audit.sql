-- uses: delivery_lines
WITH counts AS (
    SELECT file_id, count(*) FILTER (kind = 'record') AS records, count(*) FILTER (kind = 'malformed') AS malformed,
           count(*) FILTER (kind = 'empty') AS empty
    FROM delivery_lines GROUP BY file_id
), headers AS (
    SELECT *, ['alignment', 'lighting_condition'] AS optional,
           [name FOR name IN optional IF NOT list_contains(header, name)] AS left_out,
           [name FOR name IN header IF NOT list_contains(required || optional, name)] AS extra
    FROM delivery_headers
)
SELECT file_id, missing = [] AS accepted,
       coalesce(array_to_string(missing, ','), '') AS missing_required,
       coalesce(array_to_string(left_out, ','), '') AS missing_optional,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
       coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed_lines, coalesce(empty, 0) AS empty_lines
FROM headers LEFT JOIN counts USING (file_id)
