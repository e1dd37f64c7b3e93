-- The codes in use that their dimension lacks.
WITH used AS (
    SELECT taxi_type, count(*) OVER (PARTITION BY taxi_type) AS all_trips,
           unnest(['vendor_id', 'ratecodeid', 'payment_type', 'store_and_fwd_flag', 'pickup_location_id',
                   'dropoff_location_id']) AS column_name,
           unnest(['dim_vendor', 'dim_rate_code', 'dim_payment', 'dim_store_fwd_flag', 'zones', 'zones']) AS dimension,
           unnest([vendor_id::VARCHAR, ratecodeid::VARCHAR, payment_type::VARCHAR, store_and_fwd_flag,
                   pickup_location_id::VARCHAR, dropoff_location_id::VARCHAR]) AS code
    FROM trips
)
SELECT taxi_type, column_name, code, count(*) AS trips, count(*) / any_value(all_trips) AS trip_share
FROM used
ANTI JOIN (SELECT dimension, code FROM code_labels UNION ALL SELECT 'zones', locationid::VARCHAR FROM zone_lookup)
    USING (dimension, code)
GROUP BY ALL
