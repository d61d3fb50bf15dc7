SELECT seq, point_id, road_name, num_units, a.latitude AS latitude_x, a.longitude AS longitude_x,
       p.latitude AS latitude_y, p.longitude AS longitude_y
FROM accidents a LEFT JOIN road_points p USING (road_name)
