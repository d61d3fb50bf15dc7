-- uses: transform_accidents
WITH named AS (
    SELECT 'assigned' AS join_name, seq, road_name FROM transform_accidents
    UNION ALL SELECT 'reported', seq, road_name FROM accidents
), joined AS (
    SELECT join_name, seq, road_name, count(point_id) AS matches, count(*) AS results
    FROM named LEFT JOIN road_points USING (road_name) GROUP BY ALL
)
SELECT join_name, matches, count(*) AS rows_before, sum(results)::BIGINT AS rows_after,
       count(DISTINCT road_name) AS road_names
FROM joined GROUP BY join_name, matches
