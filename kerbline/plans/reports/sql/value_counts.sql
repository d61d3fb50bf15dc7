-- uses: readable_accidents
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM readable_accidents)
    UNPIVOT (value FOR column_name IN (weather_condition, lighting_condition, alignment, first_crash_type,
                                       prim_contributory_cause, most_severe_injury, crash_hour, crash_day_of_week))
    GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY column_name
    ORDER BY CASE WHEN column_name IN ('crash_hour', 'crash_day_of_week') THEN value::BIGINT ELSE -n END, value
))::INT AS position
FROM counts
