-- Trips by the months between their pickup and their file.
SELECT taxi_type, pickup_month, date_diff('month', pickup_month, make_date(file_year, file_month, 1))::INTEGER
           AS lag_months,
       count(*) AS trips, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       sum(count(*)) OVER (PARTITION BY taxi_type, pickup_month ORDER BY lag_months)
           / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_month) AS cumulative_share
FROM trips
WHERE pickup_month IS NOT NULL
GROUP BY taxi_type, pickup_month, lag_months
