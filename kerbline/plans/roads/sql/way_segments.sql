-- Each usable vertex with the next one; a way's last vertex is paired with itself.
-- uses: way_vertices
SELECT way_id, lat AS lat1, lon AS lon1,
       coalesce(lead(lat) OVER line, lat) AS lat2, coalesce(lead(lon) OVER line, lon) AS lon2
FROM way_vertices WINDOW line AS (PARTITION BY way_id ORDER BY place)
