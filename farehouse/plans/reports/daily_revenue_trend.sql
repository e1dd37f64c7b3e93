-- Every day of a published month, joined to the days of the year before it.
WITH days AS (
    SELECT taxi_type, pickup_datetime::DATE AS day, count(*) AS n, sum(total) AS taken FROM trips GROUP BY ALL
),
calendar AS (
    SELECT taxi_type, unnest(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT taxi_type, make_date(file_year, file_month, 1) AS start FROM trips)
)
SELECT c.taxi_type, pickup_date, coalesce(sum(n) FILTER (day = pickup_date), 0)::BIGINT AS trips,
       coalesce(sum(taken) FILTER (day = pickup_date), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(taken) FILTER (day > pickup_date - 7), 0)::DOUBLE / 7 AS revenue_7d_avg,
       coalesce(sum(taken) FILTER (year(day) = year(pickup_date)), 0)::DECIMAL(28, 2) AS revenue_ytd,
       coalesce(sum(taken) FILTER (day = pickup_date - 364), 0)::DECIMAL(28, 2) AS revenue_year_ago
FROM calendar c LEFT JOIN days d ON d.taxi_type = c.taxi_type AND day BETWEEN pickup_date - 366 AND pickup_date
GROUP BY ALL
