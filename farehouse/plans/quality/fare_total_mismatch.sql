-- Totals that differ from the sum of their charges by more than a cent.
WITH gaps AS (
    SELECT *, try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) - list_sum([
               coalesce(try_cast(charge::VARCHAR AS DECIMAL(18, 2)), 0)
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                              congestion_surcharge, ehail_fee, airport_fee]
           ]) AS gap
    FROM staged
    WHERE source_table IN ('green_trips', 'yellow_trips')
)
SELECT taxi_type, vendorid, file_year, file_month, count(*) AS checked_rows,
       count(*) FILTER (abs(gap) > 0.01) AS mismatched_rows,
       coalesce(sum(gap) FILTER (abs(gap) > 0.01), 0)::DECIMAL(28, 2) AS net_gap,
       coalesce(max(abs(gap)) FILTER (abs(gap) > 0.01), 0)::DECIMAL(28, 2) AS largest_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
