-- The history is load 1 and each revision a further load, which keeps only keys that are new.
SELECT load_id::INTEGER AS load_id, taxi_type, count(*) AS row_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, dense_rank() OVER (ORDER BY revision NULLS FIRST) AS load_id
    FROM facts
    WHERE source_table <> 'yellow_trips_v2'
    QUALIFY rank() OVER (PARTITION BY code_trip ORDER BY revision NULLS FIRST) = 1
)
GROUP BY ALL
