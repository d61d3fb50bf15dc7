-- uses: accidents_per_road_km
WITH rated AS (
    SELECT way_id, highway, length_m, accident_count,
           length_m * sum(accident_count) OVER class / sum(length_m) OVER class AS expected
    FROM accidents_per_road_km WHERE length_m > 0 WINDOW class AS (PARTITION BY highway)
), weighted AS (
    SELECT *, 1 / (1 + expected * greatest(0, sum((accident_count - expected) ^ 2 - expected) OVER class
                                              / nullif(sum(expected ^ 2) OVER class, 0))) AS weight
    FROM rated WINDOW class AS (PARTITION BY highway)
)
SELECT * EXCLUDE (weight), weight * expected + (1 - weight) * accident_count AS estimate,
       estimate - expected AS excess
FROM weighted
