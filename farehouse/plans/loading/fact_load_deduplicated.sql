-- Each key's row with the greatest total; ties go to the smallest row.
SELECT fact.*
FROM trips
QUALIFY row_number() OVER (PARTITION BY code_trip ORDER BY total DESC NULLS LAST, fact) = 1
