-- Days with more than three times the mean of the 28 days before.
WITH days AS (
    SELECT pickup_location_id, pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM trips GROUP BY ALL
)
SELECT d.*, sum(e.trips)::BIGINT AS prior_trips, d.trips / (prior_trips / 28) AS lift
FROM days d
JOIN days e ON e.pickup_location_id = d.pickup_location_id AND e.pickup_date BETWEEN d.pickup_date - 28
    AND d.pickup_date - 1
GROUP BY d.pickup_location_id, d.pickup_date, d.trips
HAVING d.trips >= 3 AND 28 * d.trips > 3 * prior_trips
