-- uses: build_warehouse
SELECT * EXCLUDE (injury_severity_id, weather_id, traffic_control_id, crash_type_id, cause_id, road_id, time_id)
         REPLACE (id_fact + (SELECT coalesce(max(id_fact), 0) FROM stored_facts) AS id_fact)
FROM build_warehouse
