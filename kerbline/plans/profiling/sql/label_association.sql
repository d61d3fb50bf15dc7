-- uses: readable_accidents
WITH labels AS (
    SELECT seq, name, label
    FROM (SELECT * REPLACE (clean_lighting AS lighting_condition, clean_alignment AS alignment) FROM readable_accidents)
    UNPIVOT (label FOR name IN (weather_condition, traffic_control_device, first_crash_type,
                                prim_contributory_cause, most_severe_injury, lighting_condition, alignment))
    WHERE label <> 'NAN'
), observed AS (
    SELECT a.name AS column_a, b.name AS column_b, a.label AS x, b.label AS y, count(*) AS seen
    FROM labels a JOIN labels b USING (seq) WHERE a.name < b.name GROUP BY ALL
), cells AS (
    SELECT *, x_total * y_total / sum(seen) OVER (PARTITION BY column_a, column_b) AS expected
    FROM (SELECT column_a, column_b, x, sum(seen) AS x_total FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, y, sum(seen) AS y_total FROM observed GROUP BY ALL) USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, x, y)
), measured AS (
    SELECT column_a, column_b, sum(seen)::BIGINT AS n, least(count(DISTINCT x), count(DISTINCT y)) AS k,
           sum((coalesce(seen, 0) - expected) ^ 2 / expected) AS statistic
    FROM cells GROUP BY column_a, column_b
), names AS (
    SELECT unnest(['weather_condition', 'traffic_control_device', 'first_crash_type', 'prim_contributory_cause',
                   'most_severe_injury', 'lighting_condition', 'alignment']) AS name
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, CASE WHEN k > 1 THEN statistic END AS chi_square,
       sqrt(chi_square / n / (k - 1)) AS cramers_v
FROM names a JOIN names b ON a.name < b.name LEFT JOIN measured m ON m.column_a = a.name AND m.column_b = b.name
