-- Each month of three landings: landed up to the first month without a file, not tried after it.
WITH months AS (
    SELECT service, file_year, unnest(range(1, 13))::INTEGER AS file_month
    FROM (VALUES ('green', 2022), ('yellow', 2022), ('yellow', 2023)) landings (service, file_year)
),
offered AS (
    SELECT *, min(file_month) FILTER (n IS NULL) OVER (PARTITION BY service, file_year) AS gap
    FROM months
    LEFT JOIN (SELECT taxi_type AS service, file_year, file_month, count(*) AS n FROM monthly_rows GROUP BY ALL)
        USING (service, file_year, file_month)
)
SELECT service, file_year, file_month,
       CASE WHEN file_month > gap THEN 'not_tried' WHEN file_month = gap THEN 'failed' ELSE 'landed' END AS status,
       if(status = 'landed', n, 0) AS row_count,
       if(status = 'landed', format('{0}/{1}/{0}_tripdata_{1}-{2:02d}.parquet', service, file_year, file_month), NULL)
           AS raw_path
FROM offered
