-- The fact rows of each service's 2022 files before its first missing month.
SELECT fact.*
FROM trips
WHERE file_year = 2022
QUALIFY file_month = dense_rank() OVER (PARTITION BY taxi_type ORDER BY file_month)
