-- The keys and amounts that were both charged and reversed.
SELECT code_trip, abs(total) AS amount, count(*) FILTER (total > 0) AS charges,
       count(*) FILTER (total < 0) AS reversals,
       least(charges, reversals) AS matched_pairs,
       min(file_year * 12 + file_month) FILTER (total < 0) - min(file_year * 12 + file_month) FILTER (total > 0)
           AS lag_months
FROM trips
WHERE taxi_type = 'Yellow'
GROUP BY code_trip, amount
HAVING matched_pairs > 0
