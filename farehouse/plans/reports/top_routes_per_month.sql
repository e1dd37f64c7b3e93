-- The ten routes with the most trips in each service and month.
SELECT taxi_type, pickup_month,
       (row_number() OVER (
           PARTITION BY taxi_type, pickup_month ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
       ))::INTEGER AS route_rank,
       pickup_location_id, dropoff_location_id, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone,
       count(*) AS trips, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM trips
LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
WHERE pickup_month IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY taxi_type, pickup_month, pickup_location_id, dropoff_location_id, p.zone_name, d.zone_name
QUALIFY route_rank <= 10
