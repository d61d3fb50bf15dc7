WITH RECURSIVE dense AS (
    SELECT floor(500 * latitude)::BIGINT AS y, floor(500 * longitude)::BIGINT AS x, count(*) AS n,
           sum(latitude) AS latitudes, sum(longitude) AS longitudes
    FROM accidents WHERE abs(latitude) <= 85 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY y, x HAVING n >= 25
), reached(origin, y, x) AS (
    SELECT [y, x], y, x FROM dense
    UNION
    SELECT origin, d.y, d.x FROM reached r JOIN dense d ON abs(r.y - d.y) <= 1 AND abs(r.x - d.x) <= 1
    WHERE origin < [d.y, d.x]
)
SELECT corner[1] AS cell_lat, corner[2] AS cell_lon, count(*) AS cells, sum(n)::BIGINT AS accident_count,
       sum(latitudes) / sum(n) AS mean_latitude, sum(longitudes) / sum(n) AS mean_longitude
FROM (SELECT y, x, min(origin) AS corner FROM reached GROUP BY y, x) JOIN dense USING (y, x) GROUP BY corner
