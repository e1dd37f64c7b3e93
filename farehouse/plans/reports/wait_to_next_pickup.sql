-- Each drop-off joined to the next pickup of its service in its zone.
WITH dropoffs AS (
    SELECT taxi_type, dropoff_location_id, dropoff_datetime FROM trips
    WHERE dropoff_location_id IS NOT NULL AND dropoff_datetime IS NOT NULL
),
pickups AS (
    SELECT taxi_type, pickup_location_id, pickup_datetime FROM trips WHERE pickup_datetime IS NOT NULL
),
waits AS (
    SELECT d.*, (epoch_us(pickup_datetime) - epoch_us(dropoff_datetime)) / 1e6 AS wait
    FROM dropoffs d
    ASOF LEFT JOIN pickups p
        ON p.taxi_type = d.taxi_type AND pickup_location_id = dropoff_location_id AND dropoff_datetime < pickup_datetime
)
SELECT taxi_type, dropoff_location_id, hour(dropoff_datetime)::INTEGER AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS matched_dropoffs, avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
