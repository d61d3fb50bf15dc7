-- uses: parsed_responses
SELECT point_id, count(response_id) AS attempts,
       last(status ORDER BY fetched_at, response_id) AS last_status, max(fetched_at) AS last_fetched_at,
       coalesce(abs(latitude) <= 85 AND abs(longitude) <= 180, false) AS can_retry
FROM road_points LEFT JOIN parsed_responses USING (point_id)
GROUP BY point_id, latitude, longitude HAVING bool_or(is_good) IS NOT TRUE
