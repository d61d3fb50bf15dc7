-- uses: extract_road_tags, speed_readings
SELECT point_id, road_name, highway, surface, lit, oneway, maxspeed, maxspeed_kmh,
       CASE lit WHEN 'yes' THEN 1 ELSE 0 END AS lit_bin,
       CASE oneway WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS oneway_bin
FROM extract_road_tags LEFT JOIN speed_readings USING (maxspeed)
