-- Each monthly file's rows by where their pickup lies against the file's month.
SELECT taxi_type AS service, file_year, file_month, count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) FILTER (date_trunc('month', pickup_datetime) < make_date(file_year, file_month, 1)) AS rows_before,
       count(*) FILTER (date_trunc('month', pickup_datetime) = make_date(file_year, file_month, 1)) AS rows_within,
       count(*) FILTER (date_trunc('month', pickup_datetime) > make_date(file_year, file_month, 1)) AS rows_after,
       count(*) FILTER (pickup_datetime IS NULL) AS rows_undated
FROM monthly_rows
GROUP BY ALL
