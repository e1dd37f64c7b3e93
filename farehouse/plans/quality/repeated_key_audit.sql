-- The keys with several rows, and how those rows differ.
SELECT code_trip, count(*) AS row_count, count(DISTINCT fact) AS distinct_rows,
       count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
                       pickup_location_id, dropoff_location_id, taxi_type)) AS distinct_identities,
       CASE WHEN distinct_identities > 1 THEN 'collision' WHEN distinct_rows = 1 THEN 'exact_copies'
           ELSE 'restated' END AS kind,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS net_total
FROM trips
GROUP BY code_trip
HAVING count(*) > 1
