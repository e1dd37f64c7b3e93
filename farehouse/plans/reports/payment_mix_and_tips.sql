-- Trips, fares and tips by kind of payment.
SELECT taxi_type, pickup_month, payment_type, label AS payment_desc, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_month) AS trip_share,
       coalesce(sum(fare), 0)::DECIMAL(28, 2) AS fares, coalesce(sum(tip), 0)::DECIMAL(28, 2) AS tips,
       if(fares > 0, tips::DOUBLE / fares::DOUBLE, NULL) AS tip_rate, count(*) FILTER (tip > 0) AS tipped_trips
FROM trips LEFT JOIN code_labels ON dimension = 'dim_payment' AND code = payment_type::VARCHAR
GROUP BY taxi_type, pickup_month, payment_type, label
