-- uses: checked_messages
SELECT window_start, count(*) AS messages, count(reason) AS invalid, invalid / messages AS invalid_share,
       sum(payload_bytes)::BIGINT AS payload_bytes
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, sent_at) - to_minutes(unnest([0, 5])) AS window_start
      FROM checked_messages)
GROUP BY window_start
