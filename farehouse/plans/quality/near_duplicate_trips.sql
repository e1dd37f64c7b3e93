-- Chains of alike rows whose pickups are at most 60 seconds apart.
WITH alike AS (
    SELECT struct_pack(taxi_type, vendor_id, pickup_location_id, dropoff_location_id,
                       trip_distance := trip_distance + 0, total_amount := total) AS shared,
           pickup_datetime
    FROM trips
    WHERE COLUMNS(['vendor_id', 'pickup_location_id', 'dropoff_location_id', 'total', 'pickup_datetime']) IS NOT NULL
      AND NOT isnan(trip_distance)
),
marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY shared ORDER BY pickup_datetime)
               + INTERVAL 60 SECONDS AS opens
    FROM alike
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shared ORDER BY pickup_datetime) AS chain FROM marked
)
SELECT shared.*, first_pickup, last_pickup, row_count
FROM (
    SELECT shared, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS row_count
    FROM numbered
    GROUP BY shared, chain
)
WHERE first_pickup < last_pickup
