-- Each month's count, grown by the factors of the development triangle that it has yet to go through.
WITH lagged AS (
    SELECT taxi_type, pickup_month, date_diff('month', pickup_month, file) AS lag,
           date_diff('month', pickup_month, max(file) OVER (PARTITION BY taxi_type)) AS age
    FROM (SELECT taxi_type, pickup_month, make_date(file_year, file_month, 1) AS file FROM trips)
    QUALIFY pickup_month >= min(file) OVER (PARTITION BY taxi_type) AND lag >= 0
),
factors AS (
    SELECT taxi_type, step, count(*) FILTER (lag <= step) / nullif(count(*) FILTER (lag < step), 0) AS factor
    FROM (SELECT *, unnest(range(1, age + 1)) AS step FROM lagged)
    GROUP BY ALL
),
months AS (
    SELECT taxi_type, pickup_month, age, count(*) AS trips_so_far FROM lagged GROUP BY ALL
)
SELECT m.taxi_type, pickup_month, trips_so_far, 1 / coalesce(product(factor), 1) AS completeness,
       trips_so_far / completeness AS expected_trips
FROM months m LEFT JOIN factors f ON f.taxi_type = m.taxi_type AND step > age
GROUP BY m.taxi_type, pickup_month, trips_so_far
