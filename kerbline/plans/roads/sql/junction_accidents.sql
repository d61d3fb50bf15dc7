-- uses: measured_roads, readable_accidents
WITH segments AS (
    FROM way_segments SEMI JOIN measured_roads USING (way_id) WHERE lat1 <> lat2 OR lon1 <> lon2
), junctions AS (
    SELECT row_number() OVER (ORDER BY lat1, lon1) AS junction_id, lat1 AS lat, lon1 AS lon, count(*) AS arms
    FROM (SELECT lat1, lon1, lat2, lon2 FROM segments UNION SELECT lat2, lon2, lat1, lon1 FROM segments)
    GROUP BY lat1, lon1 HAVING arms >= 3
), tied AS (
    SELECT seq, severe, junction_id,
           111195 * sqrt((lat - latitude) ^ 2 + ((lon - longitude) * cos(radians(latitude))) ^ 2) AS metres
    FROM (FROM readable_accidents WHERE abs(latitude) <= 85 AND abs(longitude) <= 180)
    JOIN (SELECT *, floor(1000 * lat) + unnest([-1, 0, 1]) AS band FROM junctions) ON floor(1000 * latitude) = band
    WHERE metres <= 30 QUALIFY metres <= min(metres) OVER (PARTITION BY seq) + 0.001
)
SELECT junction_id, lat AS latitude, lon AS longitude, arms, count(seq) AS accident_count,
       count(*) FILTER (severe) AS severe_count
FROM junctions
LEFT JOIN (SELECT seq, severe, min(junction_id) AS junction_id FROM tied GROUP BY ALL) USING (junction_id)
GROUP BY ALL
