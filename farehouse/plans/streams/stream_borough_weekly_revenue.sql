-- Each trip counted in the seven periods that hold its pickup.
SELECT borough, (pickup_datetime::DATE - back::INTEGER)::TIMESTAMP AS period_start, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT pickup_datetime, pickup_location_id, total, unnest(range(7)) AS back FROM trips)
LEFT JOIN zone_lookup ON locationid = pickup_location_id
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
