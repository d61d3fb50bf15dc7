-- uses: ways_within_radius
SELECT point_id, road_name, way_id, tags['highway'] AS highway, tags['surface'] AS surface, tags['lit'] AS lit,
       tags['oneway'] AS oneway, tags['maxspeed'] AS maxspeed
FROM road_points
LEFT JOIN (SELECT point_id, min(way_id) AS way_id FROM ways_within_radius GROUP BY point_id) USING (point_id)
LEFT JOIN ways USING (way_id)
