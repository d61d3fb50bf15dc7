-- uses: decoded_messages
WITH hours AS (
    SELECT road_name, hour_time, count(DISTINCT [row_id]) AS n,
           coalesce(hour_time - lag(hour_time) OVER (PARTITION BY road_name ORDER BY hour_time)
                    > INTERVAL 6 HOURS, true) AS opens
    FROM decoded_messages WHERE road_name IS NOT NULL AND hour_time IS NOT NULL GROUP BY road_name, hour_time
)
SELECT road_name, min(hour_time) AS first_time, max(hour_time) AS last_time, sum(n)::BIGINT AS accident_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY road_name ORDER BY hour_time) AS episode FROM hours)
GROUP BY road_name, episode HAVING accident_count >= 2
