-- uses: accident_calendar
SELECT row_number() OVER (ORDER BY first_seq) AS time_id, * EXCLUDE (first_seq)
FROM (SELECT * EXCLUDE (seq), min(seq) AS first_seq FROM accident_calendar GROUP BY ALL)
