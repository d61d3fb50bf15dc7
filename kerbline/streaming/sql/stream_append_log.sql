-- uses: checked_messages
SELECT message_id, sent_at, message, list_unique(json_keys(message))::INT AS members
FROM checked_messages WHERE reason IS NULL
