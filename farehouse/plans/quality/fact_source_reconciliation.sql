-- The bag differences between append-only loads and the files as now published.
WITH versions AS (
    SELECT fact, pickup_month, total,
           rank() OVER (PARTITION BY code_trip ORDER BY revision NULLS FIRST) = 1 AS is_loaded,
           revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY file_year, file_month) AS is_published
    FROM facts
    WHERE source_table IN ('yellow_trips', 'yellow_resends')
),
loaded AS (SELECT fact, pickup_month, total FROM versions WHERE is_loaded),
published AS (SELECT fact, pickup_month, total FROM versions WHERE is_published),
sides AS (
    SELECT 'source' AS side, * FROM published
    UNION ALL SELECT 'fact', * FROM loaded
    UNION ALL SELECT 'missing', * FROM (FROM published EXCEPT ALL FROM loaded)
    UNION ALL SELECT 'surplus', * FROM (FROM loaded EXCEPT ALL FROM published)
)
SELECT pickup_month, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'fact') AS fact_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'surplus') AS surplus_rows,
       coalesce(sum(CASE side WHEN 'source' THEN total WHEN 'fact' THEN -total END), 0)::DECIMAL(28, 2) AS revenue_gap
FROM sides
GROUP BY ALL
