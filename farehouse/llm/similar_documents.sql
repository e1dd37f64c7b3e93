WITH RECURSIVE spaced AS MATERIALIZED (
    SELECT doc_id, trim(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS text FROM documents
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, text, min(doc_id) AS doc_id, count(*) AS copies FROM spaced GROUP BY text
),
words AS (
    SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT node, string_split(text, ' ') AS words FROM texts)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT node,
        string_agg(word, ' ')
            OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place = 1 OR place + 4 <= n_words
),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
overlapping AS (
    SELECT own.node, other.node AS partner, count(*) AS shared
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT overlapping.node, partner
    FROM overlapping JOIN sizes own USING (node) JOIN sizes other ON other.node = partner
    WHERE 5 * shared >= 4 * (own.size + other.size - shared)
),
reached(node, partner) AS (
    SELECT * FROM links UNION SELECT reached.node, links.partner FROM reached JOIN links ON links.node = reached.partner
),
classes AS (SELECT reached.node, min(doc_id) AS class_id FROM reached JOIN texts ON texts.node = partner GROUP BY ALL),
degrees AS (SELECT links.node, sum(copies) - 1 AS n_links FROM links JOIN texts ON texts.node = partner GROUP BY ALL)
SELECT spaced.doc_id, class_id, n_links::BIGINT AS n_links
FROM spaced JOIN texts USING (text) JOIN classes USING (node) JOIN degrees USING (node)
