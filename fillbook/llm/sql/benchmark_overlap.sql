WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, size,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM (SELECT *, least(len(w), 13) AS size FROM words WHERE is_item AND len(w) > 0)
), runs AS (
    SELECT id AS doc_id, size, unnest(range(1, len(w) - size + 2)) AS first,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM words JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits ON doc_id = id WHERE NOT is_item
