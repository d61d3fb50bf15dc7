-- uses: accident_nearest_road, readable_accidents
SELECT way_id, highway, length_m, count(seq) AS accident_count, count(*) FILTER (severe) AS severe_count,
       1000 * count(seq) / nullif(length_m, 0) AS per_km
FROM measured_roads
LEFT JOIN (SELECT seq, way_id, severe FROM accident_nearest_road JOIN readable_accidents USING (seq)) USING (way_id)
GROUP BY way_id, highway, length_m
