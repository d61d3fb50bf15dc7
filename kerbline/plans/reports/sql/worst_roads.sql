-- uses: flatten_star
WITH by_type AS (
    SELECT road_name, first_crash_type, count(*) AS n,
           count(*) FILTER (most_severe_injury IN ('SERIOUS', 'FATAL')) AS severe
    FROM flatten_star WHERE road_name IS NOT NULL GROUP BY ALL
), by_road AS (
    SELECT road_name, sum(n)::BIGINT AS facts, sum(severe)::BIGINT AS severe_count,
           first(first_crash_type ORDER BY first_crash_type IS NULL, n DESC, first_crash_type) AS top_crash_type
    FROM by_type GROUP BY road_name
)
SELECT (row_number() OVER (ORDER BY severe_count DESC, facts DESC, road_name))::INT AS rank, *
FROM by_road QUALIFY rank <= 100
