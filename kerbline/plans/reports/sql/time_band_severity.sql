-- uses: flatten_star
WITH counts AS (
    SELECT crash_day_of_week,
           CASE WHEN crash_hour BETWEEN 0 AND 23 THEN ['night', 'morning', 'afternoon', 'evening'][crash_hour // 6 + 1]
                ELSE 'unknown' END AS time_band,
           most_severe_injury, count(*) AS facts
    FROM flatten_star GROUP BY ALL
)
SELECT *, facts / sum(facts) OVER (PARTITION BY crash_day_of_week, time_band) AS share FROM counts
