-- uses: decoded_messages
SELECT accident_day, most_severe_injury, count(*) AS messages, coalesce(sum(num_units), 0)::BIGINT AS units
FROM decoded_messages WHERE accident_day IS NOT NULL GROUP BY ALL
