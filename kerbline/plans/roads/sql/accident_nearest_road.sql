-- uses: banded_segments, measured_roads
WITH offsets AS (
    SELECT seq, way_id, (lon1 - longitude) * cos(radians(latitude)) AS x, lat1 - latitude AS y,
           (lon2 - lon1) * cos(radians(latitude)) AS dx, lat2 - lat1 AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) END AS t,
           111195 * sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) AS metres
    FROM (FROM accidents WHERE abs(latitude) <= 85 AND abs(longitude) <= 180) JOIN banded_segments
      ON floor(1000 * latitude) = band AND longitude BETWEEN least(lon1, lon2) - 0.006 AND greatest(lon1, lon2) + 0.006
), tied AS (
    SELECT seq, way_id, metres, road_name, highway, maxspeed
    FROM offsets JOIN measured_roads USING (way_id) WHERE metres <= 51
    QUALIFY metres <= min(metres) OVER (PARTITION BY seq) + 0.001
), chosen AS (
    FROM tied QUALIFY row_number() OVER (PARTITION BY seq ORDER BY way_id, metres) = 1
)
SELECT seq, way_id, CASE WHEN metres < 0.01 THEN 0 ELSE metres END AS distance_m, chosen.road_name AS way_name,
       highway, maxspeed
FROM accidents LEFT JOIN chosen USING (seq)
