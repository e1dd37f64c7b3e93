-- Pickups and drop-offs per zone and hour, with the day's running balance.
WITH ends AS (
    SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS step FROM trips
    UNION ALL
    SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 1 FROM trips
)
SELECT location_id, hour_start, count(*) FILTER (step = -1) AS pickups, count(*) FILTER (step = 1) AS dropoffs,
       sum(step)::BIGINT AS net_inflow,
       (sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE location_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY location_id, hour_start
