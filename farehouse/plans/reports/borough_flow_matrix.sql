-- Each flow between boroughs, joined to its opposite.
WITH flows AS (
    SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
           coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
    FROM trips
    LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
    LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
    GROUP BY ALL
)
SELECT f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.pickup_borough) AS share_of_origin,
       coalesce(r.trips, 0) AS return_trips
FROM flows f
LEFT JOIN flows r ON r.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
    AND r.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough
