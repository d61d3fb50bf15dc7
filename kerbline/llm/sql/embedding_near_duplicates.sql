WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id != b.vec_id AND try(list_cosine_similarity(a.vector, b.vector)) >= 0.93
), reachable (vec_id, lowest) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, lowest FROM reachable JOIN links USING (vec_id) WHERE lowest < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(lowest) AS component_id, vec_id = min(lowest) AS kept
FROM reachable GROUP BY vec_id
