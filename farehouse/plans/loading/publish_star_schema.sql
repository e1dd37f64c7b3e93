-- Each dimension's codes, and a null code for all other values, with the trips that have them.
WITH listed AS (
    SELECT dimension, code FROM code_labels UNION ALL SELECT 'dim_location', locationid::VARCHAR FROM zone_lookup
),
used AS (
    SELECT unnest(['dim_vendor', 'dim_rate_code', 'dim_payment', 'dim_store_fwd_flag', 'dim_location']) AS dimension,
           unnest([vendor_id::VARCHAR, ratecodeid::VARCHAR, payment_type::VARCHAR, store_and_fwd_flag,
                   pickup_location_id::VARCHAR]) AS value,
           total
    FROM trips
)
SELECT dimension, code, sum(trip)::BIGINT AS trips, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT u.dimension, code, 1 AS trip, total
    FROM used u LEFT JOIN listed l ON l.dimension = u.dimension AND code = value
    UNION ALL SELECT dimension, unnest([code, NULL]), 0, NULL FROM listed
)
GROUP BY ALL
