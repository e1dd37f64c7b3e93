-- Fares more than three interquartile ranges outside their route's quartiles.
WITH fares AS (
    SELECT code_trip, taxi_type, pickup_location_id, dropoff_location_id, fare FROM trips WHERE fare > 0
),
quartiles AS (
    SELECT taxi_type, pickup_location_id, dropoff_location_id,
           list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1, list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT *
FROM fares JOIN quartiles USING (taxi_type, pickup_location_id, dropoff_location_id)
WHERE fare NOT BETWEEN q1 - 3 * (q3::DECIMAL(28, 2) - q1) AND q3 + 3 * (q3::DECIMAL(28, 2) - q1)
