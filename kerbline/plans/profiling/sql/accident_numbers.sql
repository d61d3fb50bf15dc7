-- One row per accident and numeric column, with null in place of NaN. An empty table gives a row of nulls.
SELECT seq, column_name, if(isnan(cell), NULL, cell) AS value
FROM (
    SELECT seq,
           unnest(['crash_hour', 'crash_day_of_week', 'num_units', 'latitude', 'longitude', 'injuries_total',
                   'injuries_unknown', 'damage_cost']) AS column_name,
           unnest([crash_hour, crash_day_of_week, num_units, latitude, longitude, injuries_total,
                   injuries_unknown, damage_cost]) AS cell
    FROM (VALUES (1)) LEFT JOIN accidents ON true
)
