-- Yellow trips, riders and revenue per zone and hour.
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM trips
WHERE taxi_type = 'Yellow' AND pickup_datetime IS NOT NULL
GROUP BY ALL
