-- uses: speed_readings
WITH speeds AS (
    SELECT maxspeed_numeric AS speed, way_count FROM speed_readings WHERE speed IS NOT NULL
), extent AS (
    SELECT CASE WHEN min(speed) = max(speed) THEN 0.5 ELSE 0 END AS margin,
           min(speed) - margin AS lo, max(speed) + margin AS hi
    FROM speeds
), bins AS (
    SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 10 AS lower_edge, lo + bin * (hi - lo) / 10 AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM extent WHERE lo IS NOT NULL)
)
SELECT bin, lower_edge, upper_edge, coalesce(sum(way_count), 0)::BIGINT AS n
FROM bins LEFT JOIN speeds ON speed >= lower_edge AND (speed < upper_edge OR bin = 10) GROUP BY ALL
