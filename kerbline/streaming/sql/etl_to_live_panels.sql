-- uses: merge_accidents_roads
WITH latest AS (FROM merge_accidents_roads ORDER BY seq DESC, point_id DESC LIMIT 500)
SELECT panel, value, count(*) AS n
FROM (SELECT COLUMNS(*)::VARCHAR, 'all' AS messages FROM latest)
UNPIVOT (value FOR panel IN (weather_condition, lighting_condition, alignment, first_crash_type,
                             prim_contributory_cause, most_severe_injury, crash_hour, crash_day_of_week, messages))
GROUP BY ALL
