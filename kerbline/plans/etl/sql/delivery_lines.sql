-- uses: delivery_headers
SELECT line_id, file_id, header, missing,
       CASE WHEN line = '' THEN 'empty' WHEN len(fields) <= len(header) THEN 'record' ELSE 'malformed' END AS kind,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN field END
        FOR field IN fields] AS cells
FROM delivery_fields JOIN delivery_headers USING (file_id) WHERE NOT is_header
