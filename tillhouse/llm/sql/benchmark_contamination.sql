WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT FALSE AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT TRUE, item_id, text FROM benchmark)
),
sized AS (
    SELECT *, unnest(CASE
        WHEN is_item THEN [least(len(words), 13)]
        ELSE (SELECT list(DISTINCT least(len(words), 13)) FROM texts WHERE is_item)
    END) AS size
    FROM texts
),
windows AS (
    SELECT row_no, is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
    WHERE size > 0
),
hits AS (
    SELECT document.row_no, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.size)) AS place
    FROM windows AS document JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT document.is_item
),
found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), FALSE) AS contaminated
FROM texts LEFT JOIN found USING (row_no)
WHERE NOT is_item
