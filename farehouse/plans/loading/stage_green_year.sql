-- The staged rows of the green files of 2022.
SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, ehail_fee, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, trip_type, file_year, file_month, taxi_type, code_trip
FROM staged
WHERE source_table = 'green_trips' AND file_year = 2022
