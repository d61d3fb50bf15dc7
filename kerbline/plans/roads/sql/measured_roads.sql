-- uses: way_segments
WITH lengths AS (
    SELECT way_id,
           sum(111195 * sqrt((lat2 - lat1) ^ 2 + ((lon2 - lon1) * cos(radians((lat1 + lat2) / 2))) ^ 2)) AS metres
    FROM way_segments GROUP BY way_id
)
SELECT way_id, tags['name'] AS road_name, tags['highway'] AS highway, tags['maxspeed'] AS maxspeed,
       coalesce(metres, 0) AS length_m
FROM ways LEFT JOIN lengths USING (way_id) WHERE tags['highway'] IS NOT NULL
