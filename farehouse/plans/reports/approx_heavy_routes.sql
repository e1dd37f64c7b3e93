-- The routes with at least one in 500 trips, counted exactly.
SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY 500 * estimated_trips >= total_trips
