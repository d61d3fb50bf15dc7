-- uses: stream_tag_cache, extract_road_tags
WITH pairs AS (
    SELECT point_id, unnest(['highway', 'surface', 'lit', 'oneway', 'maxspeed']) AS tag_key,
           unnest([s.highway, s.surface, s.lit, s.oneway, s.maxspeed]) AS old_value,
           unnest([m.highway, m.surface, m.lit, m.oneway, m.maxspeed]) AS new_value
    FROM stream_tag_cache s JOIN extract_road_tags m USING (point_id)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
               ELSE 'changed' END AS change_kind
FROM pairs WHERE old_value IS DISTINCT FROM new_value
