-- Each yellow month in its newest version.
SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, file_year, file_month, taxi_type,
       code_trip
FROM staged
WHERE source_table IN ('yellow_trips', 'yellow_resends')
QUALIFY revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY file_year, file_month)
