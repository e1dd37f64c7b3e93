-- Each raw column's type against the declared one, with the values that conversion to int loses or cuts.
WITH found AS (
    SELECT 'green_trips' AS source_table, column_name, column_type FROM (DESCRIBE green_trips)
    UNION ALL SELECT 'yellow_trips', column_name, column_type FROM (DESCRIBE yellow_trips)
    UNION ALL SELECT 'yellow_trips_v2', column_name, column_type FROM (DESCRIBE yellow_trips_v2)
),
codes AS (
    SELECT source_table,
           unnest(['passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type', 'trip_type'])
               AS column_name,
           unnest([passenger_count, ratecodeid, pulocationid, dolocationid, payment_type, trip_type]) AS value
    FROM raw_rows
),
harmed AS (
    SELECT source_table, column_name,
           count(value) - count(try_cast(trunc(value) AS INTEGER)) AS nulled,
           count(*) FILTER (value <> try_cast(trunc(value) AS INTEGER)) AS cut
    FROM codes
    GROUP BY ALL
)
SELECT source_table, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
           ELSE lower(column_type) END AS found_type,
       CASE WHEN column_name = 'district_fee' THEN NULL
            WHEN column_name = 'vendorid' THEN 'bigint'
            WHEN column_name = 'store_and_fwd_flag' THEN 'string'
            WHEN column_name LIKE '%datetime' THEN 'timestamp'
            WHEN regexp_matches(column_name, '(count|id|type)$') THEN 'int'
            ELSE 'double' END AS declared_type,
       CASE WHEN declared_type IS NULL THEN 'undeclared' WHEN declared_type = found_type THEN 'same'
           ELSE 'converted' END AS verdict,
       coalesce(nulled, 0) AS nulled_values, coalesce(cut, 0) AS cut_values
FROM found LEFT JOIN harmed USING (source_table, column_name)
WHERE column_name NOT IN ('file_year', 'file_month')
