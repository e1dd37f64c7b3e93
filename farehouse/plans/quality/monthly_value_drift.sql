-- The greatest gap between the cumulative distributions of each file and the previous month's.
WITH measured AS (
    SELECT taxi_type AS service, make_date(file_year, file_month, 1) AS month,
           unnest(['fare_amount', 'tip_amount', 'trip_distance']) AS measure,
           unnest([fare_amount, tip_amount, trip_distance]) AS value
    FROM monthly_rows
),
paired AS (
    SELECT service, measure, value, unnest([month, (month + INTERVAL 1 MONTH)::DATE]) AS month, unnest([1, 0]) AS is_own
    FROM measured
    WHERE isfinite(value)
),
curves AS (
    SELECT service, month, measure, sum(is_own) OVER pair AS n, sum(1 - is_own) OVER pair AS m,
           sum(is_own) OVER upto / n - sum(1 - is_own) OVER upto / m AS gap
    FROM paired
    WINDOW pair AS (PARTITION BY service, month, measure), upto AS (PARTITION BY service, month, measure ORDER BY value)
)
SELECT service, year(month)::INTEGER AS file_year, month(month)::INTEGER AS file_month, measure,
       n::BIGINT AS value_count, m::BIGINT AS previous_count, max(abs(gap)) AS ks_distance
FROM curves
WHERE n > 0 AND m > 0
GROUP BY ALL
