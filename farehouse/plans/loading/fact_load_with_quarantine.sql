-- Rows and revenue by the first rule that a trip breaks.
SELECT taxi_type,
       CASE WHEN seconds IS NULL THEN 'missing_time'
            WHEN seconds < 0 OR seconds > 86400 THEN 'bad_duration'
            WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'unknown_zone'
            WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance NOT BETWEEN 0
                AND 500 THEN 'bad_distance'
            WHEN fare IS NULL OR total IS NULL THEN 'missing_amount'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM trips
LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
GROUP BY ALL
