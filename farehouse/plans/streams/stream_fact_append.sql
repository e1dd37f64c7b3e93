-- Each key's rows from the earliest monthly file that has it.
SELECT fact.* FROM trips QUALIFY rank() OVER (PARTITION BY code_trip ORDER BY file_year, file_month) = 1
