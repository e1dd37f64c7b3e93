-- Each key's rows from the first version that has it.
SELECT fact.*
FROM facts
WHERE source_table <> 'yellow_trips_v2'
QUALIFY rank() OVER (PARTITION BY code_trip ORDER BY revision NULLS FIRST) = 1
