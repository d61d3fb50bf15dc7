WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
