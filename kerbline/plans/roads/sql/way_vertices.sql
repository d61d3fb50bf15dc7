SELECT way_id, place, vertex.lat AS lat, vertex.lon AS lon
FROM (SELECT way_id, generate_subscripts(geometry, 1) AS place, unnest(geometry) AS vertex FROM ways)
WHERE abs(vertex.lat) <= 85 AND abs(vertex.lon) <= 180
