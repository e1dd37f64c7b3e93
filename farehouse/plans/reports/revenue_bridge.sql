-- Each month and each of its zones joined to the same month a year earlier.
WITH zones AS (
    SELECT taxi_type, pickup_month, pickup_location_id AS zone, count(*) AS n, coalesce(sum(total), 0) AS taken
    FROM trips
    GROUP BY ALL
),
months AS (
    SELECT z.taxi_type, z.pickup_month, sum(z.n) AS n, sum(z.taken) AS taken,
           coalesce(sum(z.n * (z.taken::DOUBLE / z.n - e.taken::DOUBLE / e.n)), 0) AS price,
           sum(z.n * coalesce(e.taken::DOUBLE / e.n, z.taken::DOUBLE / z.n)) AS repriced
    FROM zones z
    LEFT JOIN zones e ON e.taxi_type = z.taxi_type AND e.pickup_month = z.pickup_month - INTERVAL 1 YEAR
        AND e.zone IS NOT DISTINCT FROM z.zone
    GROUP BY ALL
)
SELECT m.taxi_type, m.pickup_month, (m.taken - e.taken)::DECIMAL(28, 2) AS revenue_change,
       (m.n / e.n - 1) * e.taken::DOUBLE AS volume_effect, m.price AS price_effect,
       m.repriced - m.n / e.n * e.taken::DOUBLE AS mix_effect
FROM months m JOIN months e ON e.taxi_type = m.taxi_type AND e.pickup_month = m.pickup_month - INTERVAL 1 YEAR
