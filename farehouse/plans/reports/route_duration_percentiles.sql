-- Positions in each route's sorted list of durations.
SELECT pickup_location_id, dropoff_location_id, n AS trips, sorted[(50 * n + 99) // 100] AS p50_seconds,
       sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds
FROM (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND seconds > 0 AND seconds <= 86400
    GROUP BY ALL
)
