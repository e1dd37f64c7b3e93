-- Chains of a zone's yellow pickups that are at most 30 minutes apart.
WITH marked AS (
    SELECT pickup_location_id, pickup_datetime, total,
           pickup_datetime - INTERVAL 30 MINUTES
               > lag(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS opens
    FROM trips
    WHERE taxi_type = 'Yellow' AND pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
               AS spell FROM marked
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM numbered
GROUP BY pickup_location_id, spell
HAVING count(*) > 1
