-- Zones ranked within their borough, boroughs within the city, and the total.
WITH located AS (
    SELECT borough, pickup_location_id, total FROM trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
)
SELECT 'zone' AS grain, borough, pickup_location_id, count(*) AS trips,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY borough), 0)::DOUBLE AS share_of_parent,
       (rank() OVER (PARTITION BY borough ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM located
GROUP BY borough, pickup_location_id
UNION ALL
SELECT 'borough', borough, NULL, count(*), coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE, (rank() OVER (ORDER BY revenue DESC))::INTEGER
FROM located
GROUP BY borough
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(total), 0)::DECIMAL(28, 2), NULL, 1 FROM located
