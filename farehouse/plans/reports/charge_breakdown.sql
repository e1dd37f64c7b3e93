-- Positive and negative sums of each charge.
WITH charges AS (
    SELECT taxi_type, pickup_month, charge, try_cast(billed::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM (
        FROM trips UNPIVOT INCLUDE NULLS (billed FOR charge IN (
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee))
    )
)
SELECT taxi_type, pickup_month, charge, count(*) FILTER (amount > 0) AS charged_trips,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS collected,
       coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refunded,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
FROM charges
GROUP BY ALL
