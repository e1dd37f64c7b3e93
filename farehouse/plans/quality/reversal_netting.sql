-- The n-th charge of a key and amount is cancelled if there is an n-th reversal, and the other way about.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_month, code_trip, total) AS n FROM trips
),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY taxi_type, pickup_month, code_trip, abs(total), n) = 2
               AS is_paired FROM numbered
)
SELECT taxi_type, pickup_month, count(*) FILTER (is_paired AND total > 0) AS cancelled_pairs,
       coalesce(sum(total) FILTER (is_paired AND total > 0), 0)::DECIMAL(28, 2) AS cancelled_amount,
       count(*) FILTER (NOT is_paired AND total > 0) AS open_charges,
       count(*) FILTER (NOT is_paired AND total < 0) AS open_reversals,
       coalesce(sum(total) FILTER (NOT is_paired), 0)::DECIMAL(28, 2) AS net_revenue
FROM marked
GROUP BY ALL
