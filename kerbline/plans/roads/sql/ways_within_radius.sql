-- uses: banded_segments
WITH offsets AS (
    SELECT point_id, way_id, (lon1 - longitude) * cos(radians(latitude)) AS x, lat1 - latitude AS y,
           (lon2 - lon1) * cos(radians(latitude)) AS dx, lat2 - lat1 AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) END AS t,
           111195 * sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) AS metres
    FROM (FROM road_points WHERE abs(latitude) <= 85 AND abs(longitude) <= 180) JOIN banded_segments
      ON floor(1000 * latitude) = band AND longitude BETWEEN least(lon1, lon2) - 0.006 AND greatest(lon1, lon2) + 0.006
)
SELECT point_id, way_id, CASE WHEN min(metres) < 0.01 THEN 0 ELSE min(metres) END AS distance_m,
       any_value(tags['highway']) AS highway
FROM offsets JOIN ways USING (way_id) WHERE metres <= 51 GROUP BY point_id, way_id
