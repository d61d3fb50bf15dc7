-- uses: readable_accidents
SELECT weather_condition, most_severe_injury, count(*) AS accident_count, coalesce(sum(num_units), 0)::BIGINT AS units
FROM readable_accidents WHERE weather_condition IS NOT NULL AND most_severe_injury IS NOT NULL GROUP BY ALL
