-- Trips, revenue and miles by band of distance.
SELECT taxi_type,
       CASE WHEN trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance < 0 THEN 'unknown'
            WHEN trip_distance > 100 THEN '100+' WHEN trip_distance > 20 THEN '20-100'
            WHEN trip_distance > 10 THEN '10-20' WHEN trip_distance > 5 THEN '5-10' WHEN trip_distance > 2 THEN '2-5'
            WHEN trip_distance > 1 THEN '1-2' WHEN trip_distance > 0 THEN '0-1' ELSE 'zero' END AS band,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS trip_share,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue, if(band = 'unknown', NULL, sum(trip_distance)) AS miles,
       if(band = 'zero', NULL, revenue::DOUBLE / miles) AS revenue_per_mile
FROM trips
GROUP BY taxi_type, band
