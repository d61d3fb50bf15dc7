-- uses: flatten_star
WITH features AS (
    SELECT most_severe_injury, num_units, unnest(['highway_type', 'surface', 'lit', 'oneway', 'speed_band']) AS feature,
           unnest([highway_type, surface, lit::VARCHAR, oneway::VARCHAR,
                   CASE WHEN maxspeed_kmh <= 30 THEN 'low' WHEN maxspeed_kmh <= 60 THEN 'medium'
                        WHEN NOT isnan(maxspeed_kmh) THEN 'high' END]) AS known
    FROM flatten_star
)
SELECT feature, coalesce(known, 'unknown') AS value, count(*) AS facts,
       count(*) FILTER (most_severe_injury IN ('SERIOUS', 'FATAL')) AS severe_count,
       severe_count / facts AS severe_share, avg(num_units) AS mean_units
FROM features GROUP BY feature, value
