WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words
        THEN string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    END AS passage
    FROM words
),
repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
),
judged AS (
    SELECT row, place, word, bool_or(is_repeat) OVER (PARTITION BY row ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM repeats
),
kept AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS text
    FROM judged GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
