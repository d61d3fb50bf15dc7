WITH placed AS (
    SELECT point_id, road_name, latitude, longitude,
           floor(10 * latitude)::BIGINT AS cell_lat, floor(10 * longitude)::BIGINT AS cell_lon
    FROM road_points WHERE abs(latitude) <= 85 AND abs(longitude) <= 180
)
SELECT *, count(*) OVER cell AS cell_points
FROM placed WINDOW cell AS (PARTITION BY cell_lat, cell_lon)
QUALIFY row_number() OVER (cell ORDER BY md5('42:' || point_id), point_id) <= ceil(cell_points / 10)
