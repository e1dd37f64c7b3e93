-- Each key's rows from the earliest file year that has it.
SELECT fact.*
FROM facts
SEMI JOIN (SELECT DISTINCT source_table, file_year, file_month FROM monthly_rows)
    USING (source_table, file_year, file_month)
QUALIFY file_year = min(file_year) OVER (PARTITION BY code_trip)
