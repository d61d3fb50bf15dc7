-- uses: message_panel_values
SELECT panel, value, count(*) AS n, max(message_id) AS last_message_id FROM message_panel_values GROUP BY ALL
