-- Each key's rows from the earliest load that remains without yellow 2022.
SELECT fact.*
FROM facts
WHERE source_table <> 'yellow_trips_v2' AND NOT (source_table = 'yellow_trips' AND file_year = 2022)
QUALIFY rank() OVER (
    PARTITION BY code_trip ORDER BY revision NULLS FIRST, source_table, if(revision IS NULL, file_year, 0)
) = 1
