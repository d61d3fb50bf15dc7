-- uses: speed_readings
WITH roads AS (
    SELECT tags['name'] AS road_name, tags['highway'] AS highway_type, tags['surface'] AS surface, maxspeed_kmh,
           coalesce(tags['lit'] = 'yes', false) AS lit,
           CASE tags['oneway'] WHEN 'yes' THEN true WHEN 'no' THEN false END AS oneway, min(way_id) AS first_way_id
    FROM ways LEFT JOIN speed_readings ON maxspeed = tags['maxspeed']
    WHERE tags['highway'] IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_way_id) AS road_id, * FROM roads
