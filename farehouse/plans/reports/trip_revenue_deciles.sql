-- Paid trips ranked one by one and cut into tenths.
WITH ranked AS (
    SELECT taxi_type, total,
           10 * (row_number() OVER (PARTITION BY taxi_type ORDER BY total) - 1)
               // count(*) OVER (PARTITION BY taxi_type) + 1 AS tenth
    FROM trips
    WHERE total > 0
)
SELECT taxi_type, tenth::INTEGER AS decile, count(*) AS trips, min(total) AS min_total, max(total) AS max_total,
       sum(total)::DECIMAL(28, 2) AS revenue,
       sum(revenue) OVER (PARTITION BY taxi_type ORDER BY tenth)::DOUBLE
           / sum(revenue) OVER (PARTITION BY taxi_type)::DOUBLE
           AS cumulative_share
FROM ranked
GROUP BY taxi_type, tenth
