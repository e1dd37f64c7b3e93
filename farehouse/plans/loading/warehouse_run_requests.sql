-- Each request with the rows it stages, and those whose key no earlier request brought.
WITH parsed AS (
    SELECT request_id, lower(trim(coalesce(service_arg, 'green'), ' ')) AS name,
           trim(coalesce(year_arg, '2022'), ' ') AS digits,
           name IN ('green', 'yellow') AND regexp_full_match(digits, '[0-9]{4}') AS is_valid
    FROM load_requests
),
requests AS (
    SELECT request_id, if(is_valid, name, NULL) AS service, if(is_valid, digits, NULL)::INTEGER AS file_year FROM parsed
),
landed AS (
    SELECT taxi_type AS service, file_year, file_month, code_trip FROM monthly_rows
    QUALIFY file_month = dense_rank() OVER (PARTITION BY taxi_type, file_year ORDER BY file_month)
),
taken AS (
    SELECT *, code_trip IS NOT NULL AND request_id = min(request_id) OVER (PARTITION BY code_trip) AS is_new
    FROM requests LEFT JOIN landed USING (service, file_year)
)
SELECT request_id, service, file_year,
       CASE WHEN service IS NULL THEN 'rejected' WHEN count(code_trip) = 0 THEN 'no_files' ELSE 'loaded' END AS status,
       count(DISTINCT file_month)::INTEGER AS months_loaded, count(code_trip) AS staged_rows,
       count(*) FILTER (is_new) AS appended_rows,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY request_id))::BIGINT AS fact_rows
FROM taken
GROUP BY request_id, service, file_year
