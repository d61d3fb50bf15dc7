-- uses: build_warehouse
SELECT 'extract_dataset' AS stage, count(*) AS row_count, 1 AS finished_in_run FROM accidents
UNION ALL SELECT 'transform_dataset', count(*), 1 FROM transform_accidents
UNION ALL SELECT 'extract_api', count(*), 1 FROM extract_road_tags
UNION ALL SELECT 'transform_api', count(*), 1 FROM transform_roads
UNION ALL SELECT 'merge_data', count(*), 1 FROM merge_accidents_roads
UNION ALL SELECT 'load_data', count(*), 2 FROM build_warehouse
UNION ALL SELECT 'publish', count(*), 2 FROM merge_accidents_roads
