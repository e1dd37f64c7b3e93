-- Nulls, distinct values, extremes and negatives of each fact column.
WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (code_trip))::VARCHAR FROM (SELECT fact.* FROM trips))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (taxi_type))))
),
cleaned AS (
    SELECT taxi_type, column_name,
           column_name NOT IN ('pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag') AS is_number,
           CASE WHEN is_number AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN number = 0 THEN '0' WHEN number IS NOT NULL OR NOT is_number THEN text END AS value
    FROM cells
)
SELECT taxi_type, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(number) + 0 AS min_value, max(number) + 0 AS max_value,
       if(is_number, count(*) FILTER (number < 0), NULL) AS negative_count
FROM cleaned
GROUP BY taxi_type, column_name, is_number
