-- uses: street_steps, speed_readings
WITH RECURSIVE speeds AS (
    SELECT way_id, maxspeed_kmh FROM measured_roads LEFT JOIN speed_readings USING (maxspeed)
), reached(way_id, source_way_id, hops) USING KEY (way_id) AS (
    SELECT way_id, way_id, 0 FROM speeds WHERE maxspeed_kmh IS NOT NULL
    UNION ALL
    SELECT next_way_id, min(source_way_id), min(hops) + 1
    FROM reached JOIN street_steps USING (way_id)
    WHERE next_way_id NOT IN (SELECT way_id FROM recurring.reached) GROUP BY next_way_id
)
SELECT own.way_id, source_way_id, hops, source.maxspeed_kmh
FROM speeds own LEFT JOIN reached USING (way_id) LEFT JOIN speeds source ON source.way_id = source_way_id
