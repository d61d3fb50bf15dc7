-- The pairs of touching roads with the same name, in both directions.
-- uses: measured_roads
WITH named AS (SELECT way_id, road_name, lat, lon FROM way_vertices JOIN measured_roads USING (way_id))
SELECT DISTINCT a.way_id, b.way_id AS next_way_id
FROM named a JOIN named b USING (road_name, lat, lon) WHERE a.way_id <> b.way_id
