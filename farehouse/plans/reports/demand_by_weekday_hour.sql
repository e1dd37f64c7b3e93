-- Every hour of the week for both services, with or without trips.
WITH week AS (
    SELECT unnest(['Green', 'Yellow']) AS service, (range // 24 + 1)::INTEGER AS pickup_weekday,
           (range % 24)::INTEGER AS pickup_hour
    FROM range(168)
),
judged AS (
    SELECT *, trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800 AS is_ordinary FROM trips
)
SELECT service AS taxi_type, pickup_weekday, pickup_hour, count(pickup_datetime) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       sum(trip_distance) FILTER (is_ordinary) / sum(seconds / 3600) FILTER (is_ordinary) AS avg_mph
FROM week
LEFT JOIN judged t ON t.taxi_type = service AND isodow(pickup_datetime) = pickup_weekday
    AND hour(pickup_datetime) = pickup_hour
GROUP BY ALL
