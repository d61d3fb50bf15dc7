SELECT maxspeed, way_count,
       round(try_cast(regexp_extract(maxspeed, '\d+') AS BIGINT)
             * CASE WHEN maxspeed ILIKE '%mph%' THEN 1.609 ELSE 1 END, 1)::DOUBLE AS maxspeed_kmh,
       [word FOR word IN regexp_split_to_array(maxspeed, '[\s\v\x85\pZ]+') IF regexp_full_match(word, '\d+')][1]::DOUBLE
           AS maxspeed_numeric,
       maxspeed_kmh IS NOT DISTINCT FROM maxspeed_numeric AS agree
FROM (SELECT tags['maxspeed'] AS maxspeed, count(*) AS way_count FROM ways GROUP BY ALL) WHERE maxspeed IS NOT NULL
