-- Each segment under every band of a thousandth of a degree of latitude that comes within 55 metres of it.
-- uses: way_segments
SELECT *, unnest(generate_series(floor(1000 * least(lat1, lat2) - 0.5)::BIGINT,
                                 floor(1000 * greatest(lat1, lat2) + 0.5)::BIGINT)) AS band
FROM way_segments
