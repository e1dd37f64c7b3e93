-- The re-sent rows whose eight identifying values no earlier version has.
SELECT fact.*, revision, rank() OVER (PARTITION BY code_trip ORDER BY revision NULLS FIRST) > 1 AS key_collision
FROM facts
WHERE source_table IN ('yellow_trips', 'yellow_resends')
QUALIFY revision IS NOT NULL AND 1 = rank() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_location_id,
                 dropoff_location_id, taxi_type
    ORDER BY revision NULLS FIRST)
