-- uses: decoded_messages
SELECT * EXCLUDE (sent_at, accident_day, hour_time) FROM decoded_messages
