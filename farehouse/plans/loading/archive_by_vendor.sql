-- Control totals of the yellow history per vendor and file year.
SELECT vendor_id AS vendorid, file_year, count(*) AS row_count, count(DISTINCT code_trip) AS distinct_keys,
       min(code_trip) AS min_key, max(code_trip) AS max_key, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM trips
WHERE taxi_type = 'Yellow'
GROUP BY ALL
