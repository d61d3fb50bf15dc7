-- uses: flatten_star
WITH counts AS (
    SELECT weather_condition, traffic_control_device, prim_contributory_cause, count(*) AS facts
    FROM flatten_star WHERE (weather_condition || traffic_control_device || prim_contributory_cause) IS NOT NULL
    GROUP BY ALL
)
SELECT weather_condition, traffic_control_device,
       (row_number() OVER (setting ORDER BY facts DESC, prim_contributory_cause))::INT AS rank,
       prim_contributory_cause, facts, facts / sum(facts) OVER setting AS share
FROM counts WINDOW setting AS (PARTITION BY weather_condition, traffic_control_device) QUALIFY rank <= 3
