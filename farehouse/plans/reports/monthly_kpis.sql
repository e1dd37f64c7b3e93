-- Monthly totals, each joined to the month and the year before.
WITH months AS (
    SELECT taxi_type, pickup_month, count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
           coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue, revenue::DOUBLE / count(*) AS revenue_per_trip,
           avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_distance
    FROM trips
    GROUP BY taxi_type, pickup_month
)
SELECT m.*, m.revenue::DOUBLE / p.revenue::DOUBLE - 1 AS growth_on_month,
       m.revenue::DOUBLE / y.revenue::DOUBLE - 1 AS growth_on_year
FROM months m
LEFT JOIN months p ON p.taxi_type = m.taxi_type AND p.pickup_month = m.pickup_month - INTERVAL 1 MONTH AND p.revenue > 0
LEFT JOIN months y ON y.taxi_type = m.taxi_type AND y.pickup_month = m.pickup_month - INTERVAL 1 YEAR AND y.revenue > 0
