-- The daily zone summary computed afresh from the newest version of each yellow month.
SELECT pickup_datetime::DATE AS pickup_date, pickup_location_id, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT * FROM facts
    WHERE source_table IN ('yellow_trips', 'yellow_resends')
    QUALIFY revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY file_year, file_month)
)
GROUP BY ALL
