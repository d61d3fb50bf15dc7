-- uses: stream_tag_cache
SELECT point_id, road_name, response_id, highway, surface, lit, oneway, maxspeed,
       round(try_cast(regexp_extract(maxspeed, '\d+') AS BIGINT)
             * CASE WHEN maxspeed ILIKE '%mph%' THEN 1.609 ELSE 1 END, 1)::DOUBLE AS maxspeed_kmh,
       CASE lit WHEN 'yes' THEN 1 ELSE 0 END AS lit_bin,
       CASE oneway WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS oneway_bin
FROM road_points LEFT JOIN stream_tag_cache USING (point_id)
