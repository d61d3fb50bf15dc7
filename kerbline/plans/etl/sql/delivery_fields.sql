-- Every delivered line with its unquoted fields, which are null if its quoting is broken.
WITH lines AS (
    SELECT line_id, file_id, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
    FROM accident_lines
)
SELECT *,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
            THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1)]
       END AS fields
FROM lines
