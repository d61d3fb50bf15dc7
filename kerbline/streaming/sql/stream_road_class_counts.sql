-- uses: accident_nearest_road, readable_accidents
SELECT highway, most_severe_injury, count(*) AS accident_count, coalesce(sum(num_units), 0)::BIGINT AS units
FROM readable_accidents JOIN accident_nearest_road USING (seq) GROUP BY ALL
