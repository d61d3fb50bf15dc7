-- uses: decoded_messages
SELECT row_id, message_id, min(message_id) OVER sendings AS first_message_id, count(*) OVER sendings AS versions,
       road_name, most_severe_injury, num_units
FROM decoded_messages WHERE row_id IS NOT NULL
WINDOW sendings AS (PARTITION BY row_id) QUALIFY message_id = max(message_id) OVER sendings
