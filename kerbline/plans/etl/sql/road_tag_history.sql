-- uses: parsed_responses
WITH answers AS (
    SELECT *, [highway, surface, lit, oneway, maxspeed] AS tags
    FROM parsed_responses WHERE is_good
    QUALIFY response_id = max(response_id) OVER (PARTITION BY point_id, fetched_at)
), changes AS (
    FROM answers QUALIFY tags IS DISTINCT FROM lag(tags) OVER (PARTITION BY point_id ORDER BY fetched_at)
)
SELECT point_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY point_id ORDER BY fetched_at) AS valid_to,
       highway, surface, lit, oneway, maxspeed
FROM changes
