-- uses: readable_accidents
SELECT seq, crash_time,
       (SELECT coalesce(max(id_fact), 0) FROM stored_facts)
           + row_number() OVER (ORDER BY crash_time NULLS LAST, seq) AS id_fact
FROM readable_accidents
