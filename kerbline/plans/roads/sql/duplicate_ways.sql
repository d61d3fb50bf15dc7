-- uses: way_vertices
WITH lines AS (
    SELECT way_id, least(list([lat, lon] ORDER BY place), list([lat, lon] ORDER BY place DESC)) AS line
    FROM way_vertices GROUP BY way_id HAVING count(*) > 1
)
SELECT way_id, min(way_id) OVER copies AS first_way_id, count(*) OVER copies AS group_size
FROM lines WINDOW copies AS (PARTITION BY line) QUALIFY way_id > first_way_id
