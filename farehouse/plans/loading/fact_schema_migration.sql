-- Each key's rows, with their own fees, from the earliest year that has it or else from the newer layout.
SELECT fact.*, ehail_fee, district_fee
FROM facts
WHERE source_table <> 'yellow_resends'
QUALIFY rank() OVER (
    PARTITION BY code_trip ORDER BY if(source_table = 'yellow_trips_v2', NULL, file_year) NULLS LAST
) = 1
