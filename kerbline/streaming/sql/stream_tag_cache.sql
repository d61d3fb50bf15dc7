-- uses: parsed_responses
SELECT point_id, response_id, fetched_at, highway, surface, lit, oneway, maxspeed
FROM parsed_responses WHERE is_good
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY fetched_at DESC, response_id DESC) = 1
