-- Each key's rows and net total in its newest version.
SELECT code_trip, revision, count(*) AS row_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS net_total
FROM facts
WHERE source_table IN ('yellow_trips', 'yellow_resends')
GROUP BY code_trip, revision
QUALIFY revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY code_trip)
