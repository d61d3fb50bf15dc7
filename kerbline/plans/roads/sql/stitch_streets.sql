-- uses: street_steps
WITH RECURSIVE reached(origin, way_id) AS (
    SELECT way_id, way_id FROM measured_roads WHERE road_name IS NOT NULL
    UNION
    SELECT origin, next_way_id FROM reached JOIN street_steps USING (way_id) WHERE origin < next_way_id
)
SELECT street_id, road_name, count(*) AS way_count, sum(length_m) AS length_m
FROM (SELECT way_id, min(origin) AS street_id FROM reached GROUP BY way_id) JOIN measured_roads USING (way_id)
GROUP BY street_id, road_name
