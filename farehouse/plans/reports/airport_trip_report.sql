-- Trips counted at the airport where they start and at the one where they end.
WITH ends AS (
    SELECT 'from' AS direction, pickup_location_id AS zone, * FROM trips
    UNION ALL
    SELECT 'to', dropoff_location_id, * FROM trips
)
SELECT locationid AS airport_id, zone_name AS airport_name, direction, pickup_month, count(*) AS trips,
       count(*) FILTER (ratecodeid = 2) AS flat_rate_trips, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(try_cast(airport_fee::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS airport_fees
FROM ends JOIN zone_lookup ON locationid = zone AND service_zone = 'Airfield'
GROUP BY ALL
