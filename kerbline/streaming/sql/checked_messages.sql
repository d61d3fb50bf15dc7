SELECT message_id, sent_at, coalesce(octet_length(payload), 0)::INT AS payload_bytes, try(decode(payload)) AS message,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN message IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(message) THEN 'bad_json' WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
       END AS reason
FROM accident_messages
