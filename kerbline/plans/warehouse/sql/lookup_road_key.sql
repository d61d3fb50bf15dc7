-- uses: decoded_messages
SELECT message_id, min(road_id) AS road_id, count(*) AS matches
FROM decoded_messages m JOIN stored_roads r
  ON m.road_name IS NOT DISTINCT FROM r.road_name
 AND m.highway IS NOT DISTINCT FROM r.highway_type
 AND m.surface IS NOT DISTINCT FROM r.surface
 AND m.maxspeed_kmh IS NOT DISTINCT FROM if(isnan(r.maxspeed_kmh), NULL, r.maxspeed_kmh)
 AND (CASE m.lit_bin WHEN 1 THEN true WHEN 0 THEN false END) IS NOT DISTINCT FROM r.lit
 AND (CASE m.oneway_bin WHEN 1 THEN true WHEN 0 THEN false END) IS NOT DISTINCT FROM r.oneway
GROUP BY message_id
