-- The keys of re-sent months whose sorted rows differ between the original and the latest revision.
WITH versions AS (
    FROM latest_resends
    UNION ALL
    FROM trips SEMI JOIN yellow_resends USING (file_year, file_month) WHERE taxi_type = 'Yellow'
)
SELECT file_year, file_month, code_trip,
       CASE count(revision) WHEN count(*) THEN 'added' WHEN 0 THEN 'removed' ELSE 'changed' END AS change_type,
       count(*) - count(revision) AS rows_before, count(revision) AS rows_after,
       coalesce(sum(if(revision IS NULL, -total, total)), 0)::DECIMAL(28, 2) AS revenue_change
FROM versions
GROUP BY file_year, file_month, code_trip
HAVING list(fact ORDER BY fact) FILTER (revision IS NULL)
    IS DISTINCT FROM list(fact ORDER BY fact) FILTER (revision IS NOT NULL)
