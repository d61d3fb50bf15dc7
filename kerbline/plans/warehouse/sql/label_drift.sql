-- uses: flatten_star, readable_accidents
WITH both_sides AS (
    SELECT true AS is_stored, weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
           most_severe_injury FROM flatten_star
    UNION ALL
    SELECT false, weather_condition, traffic_control_device, first_crash_type, prim_contributory_cause,
           most_severe_injury FROM readable_accidents
), counts AS (
    SELECT column_name, label, count(*) FILTER (is_stored) AS "stored", count(*) FILTER (NOT is_stored) AS incoming
    FROM both_sides UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(* EXCLUDE (is_stored)))) GROUP BY ALL
), shares AS (
    SELECT *, "stored" / nullif(sum("stored") OVER same_column, 0) AS stored_share,
           incoming / nullif(sum(incoming) OVER same_column, 0) AS incoming_share
    FROM counts WINDOW same_column AS (PARTITION BY column_name)
)
SELECT *, list_sum([share * log2(2 * share / (stored_share + incoming_share))
                    FOR share IN [stored_share, incoming_share] IF share > 0]) / 2 AS divergence
FROM shares
