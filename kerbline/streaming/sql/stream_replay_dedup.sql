-- uses: decoded_messages
SELECT message_id, row_id, sent_at, road_name, most_severe_injury, num_units
FROM decoded_messages QUALIFY row_id IS NULL OR message_id = min(message_id) OVER (PARTITION BY row_id)
