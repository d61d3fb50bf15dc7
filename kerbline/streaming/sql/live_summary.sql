-- uses: stream_last_n, message_panel_values
SELECT panel, value, count(*) AS n FROM message_panel_values SEMI JOIN stream_last_n USING (message_id) GROUP BY ALL
UNION ALL SELECT 'messages', 'all', count(*) FROM stream_last_n HAVING count(*) > 0
