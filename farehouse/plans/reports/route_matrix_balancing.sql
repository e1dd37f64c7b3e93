-- Forty half sweeps that scale by pickup zone and by drop-off zone in turn.
WITH RECURSIVE routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) FILTER (year(pickup_datetime) = 2021) AS base_trips,
           count(*) FILTER (year(pickup_datetime) = 2022) AS actual_trips,
           [sum(actual_trips) OVER (PARTITION BY pickup_location_id),
            sum(actual_trips) OVER (PARTITION BY dropoff_location_id)] AS targets
    FROM trips
    WHERE pickup_location_id IN (SELECT locationid FROM zone_lookup)
        AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
    GROUP BY pickup_location_id, dropoff_location_id
),
sweeps AS (
    SELECT *, base_trips::DOUBLE AS projected_trips, 0 AS step FROM routes WHERE base_trips > 0
    UNION ALL
    SELECT pickup_location_id, dropoff_location_id, base_trips, actual_trips, targets,
           coalesce(projected_trips * targets[step % 2 + 1] / nullif(sum(projected_trips) OVER (
               PARTITION BY if(step % 2 = 0, pickup_location_id, dropoff_location_id)), 0), 0),
           step + 1
    FROM sweeps
    WHERE step < 40
)
SELECT pickup_location_id, dropoff_location_id, base_trips, actual_trips, projected_trips FROM sweeps WHERE step = 40
