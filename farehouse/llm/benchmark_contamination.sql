WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
words AS (
    SELECT row, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
    FROM words
),
windows AS MATERIALIZED (
    SELECT row, is_item, id, place, size, array_to_string(following[:size], ' ') AS passage
    FROM ahead JOIN sizes ON size <= len(following)
    WHERE NOT is_item OR size = least(n_words, 13)
),
hits AS MATERIALIZED (
    SELECT doc.row, doc.place, doc.size, item.id::VARCHAR AS item_id, item.row AS item_row, item.place AS item_place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
covered AS (
    SELECT row, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS items
    FROM (SELECT row, item_id, unnest(range(place, place + size)) AS place FROM hits)
    GROUP BY row
),
runs AS (
    SELECT row, count(*) + any_value(size) - 1 AS length
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY row, item_row, place - item_place ORDER BY place) AS run
        FROM hits
    )
    GROUP BY row, item_row, place - item_place, run
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts
LEFT JOIN covered USING (row)
LEFT JOIN (SELECT row, max(length) AS longest FROM runs GROUP BY row) USING (row)
WHERE NOT is_item
