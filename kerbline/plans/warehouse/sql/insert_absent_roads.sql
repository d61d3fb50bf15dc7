-- uses: road_dimension
SELECT *, false AS is_new FROM stored_roads
UNION ALL
SELECT (SELECT coalesce(max(road_id), 0) FROM stored_roads) + row_number() OVER (ORDER BY first_way_id),
       m.* EXCLUDE (road_id, first_way_id), true
FROM road_dimension m ANTI JOIN stored_roads s
  ON (m.road_name, m.highway_type, m.surface, m.maxspeed_kmh, m.lit, m.oneway)
     IS NOT DISTINCT FROM (s.road_name, s.highway_type, s.surface, s.maxspeed_kmh, s.lit, s.oneway)
