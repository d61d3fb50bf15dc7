-- uses: checked_messages
SELECT message_id, sent_at, reason, payload_bytes FROM checked_messages WHERE reason IS NOT NULL
