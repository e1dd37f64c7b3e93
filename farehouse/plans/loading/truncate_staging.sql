-- Green staging keeps its rows and yellow staging only its columns.
SELECT 'staging_green' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
       24 AS column_count FROM green_trips
UNION ALL
SELECT 'staging_yellow', count(*), 0, 23 FROM yellow_trips
