WITH entries AS (
    SELECT unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM ways
), counts AS (
    SELECT tag_key, tag_value, count(*) AS n FROM entries WHERE tag_value IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT tag_key, NULL, (SELECT count(*) FROM ways) - count(tag_value) FROM entries GROUP BY tag_key
)
SELECT tag_key, (row_number() OVER (PARTITION BY tag_key ORDER BY n DESC, tag_value NULLS FIRST))::INT AS rank,
       tag_value, n
FROM counts WHERE n > 0 QUALIFY rank <= 10
