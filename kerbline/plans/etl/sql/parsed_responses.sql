WITH documents AS (
    SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM tag_responses
), tagged AS (
    SELECT *, json_extract(document, '$.elements[0].tags') AS tags,
           [CASE WHEN json_type(tags, '$.' || key) = 'VARCHAR' THEN json_extract_string(tags, '$.' || key) END
            FOR key IN ['highway', 'surface', 'lit', 'oneway', 'maxspeed']] AS picked
    FROM documents
)
SELECT response_id, point_id, fetched_at, status,
       coalesce(json_type(document, '$.elements') = 'ARRAY', false) AS is_good,
       coalesce(list_unique(json_keys(tags)), 0)::INT AS tag_count,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT is_good OR json_array_length(document, '$.elements') = 0 THEN 'no_elements'
            WHEN tag_count = 0 THEN 'no_tags'
            ELSE 'ok'
       END AS outcome,
       picked[1] AS highway, picked[2] AS surface, picked[3] AS lit, picked[4] AS oneway, picked[5] AS maxspeed
FROM tagged
