-- One sweep over each service's whole timeline, with a stop at the midnight before every drop-off.
WITH rides AS (
    SELECT DISTINCT taxi_type, code_trip, pickup_datetime,
           dropoff_datetime FROM trips WHERE seconds > 0 AND seconds <= 86400
),
steps AS (
    SELECT taxi_type, unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant,
           unnest([1, -1, 0]) AS step
    FROM rides
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY instant) AS level FROM steps
)
SELECT taxi_type, instant::DATE AS trip_date, level::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY taxi_type, trip_date ORDER BY level DESC, instant) = 1
