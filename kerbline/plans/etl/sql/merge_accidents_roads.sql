-- uses: transform_accidents, transform_roads
SELECT seq, point_id, a.* EXCLUDE (seq), r.* EXCLUDE (point_id, road_name)
FROM transform_accidents a LEFT JOIN transform_roads r ON a.road_name = r.road_name
