-- uses: accident_nearest_road, readable_accidents
WITH days AS (
    SELECT crash_time::DATE AS day, count(*) AS n FROM readable_accidents WHERE crash_time IS NOT NULL GROUP BY day
), breaks AS (
    SELECT day FROM days
    QUALIFY sum(n) OVER (ORDER BY day) >= sum(n) OVER () * 99 // 100
        AND coalesce(lead(day) OVER (ORDER BY day) - day > 7, true)
), dated AS (
    SELECT way_id, (SELECT min(day) FROM breaks) - crash_time::DATE AS age
    FROM readable_accidents JOIN accident_nearest_road USING (seq) WHERE crash_time IS NOT NULL
), roads AS (
    SELECT way_id, count(*) FILTER (age >= 365) AS earlier, count(*) FILTER (age BETWEEN 0 AND 364) AS recent,
           count(*) FILTER (age < 0) AS later, sum(recent) OVER () / sum(earlier + recent) OVER () AS chance
    FROM dated WHERE way_id IS NOT NULL GROUP BY way_id
)
SELECT way_id, earlier, recent, later, (earlier + recent) * chance AS expected,
       (recent - expected) / nullif(sqrt((earlier + recent) * chance * (1 - chance)), 0) AS z_score
FROM roads
