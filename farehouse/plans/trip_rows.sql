-- The rows that the other SQL files build on:
--   staged         every row of the four trip tables, converted and keyed, with its source_table
--   monthly_rows   the staged rows of all monthly files, the newer layout winning a shared month
--   facts          staged rows under the fact's names, with the struct `fact` and cent-rounded amounts
--   trips          the facts of green_trips and yellow_trips
--   latest_resends the facts of each re-sent month's highest revision
WITH raw_rows AS NOT MATERIALIZED (
    SELECT 'green_trips' AS source_table, 'green' AS taxi_type,
           * RENAME (lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME SELECT 'yellow_trips' AS source_table, 'yellow' AS taxi_type, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'yellow_trips_v2' AS source_table, 'yellow' AS taxi_type, * FROM yellow_trips_v2
    UNION ALL BY NAME SELECT 'yellow_resends' AS source_table, 'yellow' AS taxi_type, * FROM yellow_resends
),
typed_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime) REPLACE (
               try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count,
               try_cast(trunc(ratecodeid) AS INTEGER) AS ratecodeid,
               try_cast(pulocationid AS INTEGER) AS pulocationid,
               try_cast(dolocationid AS INTEGER) AS dolocationid,
               try_cast(trunc(payment_type) AS INTEGER) AS payment_type,
               try_cast(trunc(trip_type) AS INTEGER) AS trip_type
           ),
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime
    FROM raw_rows
),
-- XXH64 reads a value in lanes of 8, 4 or 1 bytes. A value's first lane carries its length, and its
-- last lane ends the hash, which then seeds the next value. p1 to p5 are the algorithm's primes.
key_lanes AS NOT MATERIALIZED (
    SELECT *,
           {m: 1::UHUGEINT << 64, p1: 11400714785074694791::UHUGEINT, p2: 14029467366897019727::UHUGEINT,
            p3: 1609587929392839161::UHUGEINT, p4: 9650029242287828579::UHUGEINT,
            p5: 2870177450012600261::UHUGEINT} AS k,
           ([
               (vendorid::BIT::UBIGINT, 8, 8, true),
               (epoch_us(pickup_datetime)::BIT::UBIGINT, 8, 8, true),
               (epoch_us(dropoff_datetime)::BIT::UBIGINT, 8, 8, true),
               (passenger_count::BIT::UINTEGER, 4, 4, true),
               (CASE WHEN trip_distance = 0 THEN 0::UBIGINT
                     WHEN isnan(trip_distance) THEN 9221120237041090560::UBIGINT
                     ELSE trip_distance::BIT::UBIGINT END, 8, 8, true),
               (pulocationid::BIT::UINTEGER, 4, 4, true),
               (dolocationid::BIT::UINTEGER, 4, 4, true),
               (list_sum([ascii(taxi_type[i + 1]) << (8 * i) FOR i IN range(4)])::UBIGINT, 4, length(taxi_type), false),
               (ascii(taxi_type[5])::UBIGINT, 1, 0, length(taxi_type) = 5),
               (nullif(ascii(taxi_type[6]), 0)::UBIGINT, 1, 0, true)
           ])::STRUCT(bits UHUGEINT, width INTEGER, opens UHUGEINT, closes BOOLEAN)[] AS lanes
    FROM typed_rows
),
staged AS NOT MATERIALIZED (
    SELECT * EXCLUDE (k, lanes),
           list_reduce(
               list_filter(lanes, lambda lane: lane.bits IS NOT NULL),
               lambda state, lane: struct_update(lane, bits := (
                   ([CASE WHEN lane.opens > 0 THEN (state.bits + k.p5 + lane.opens) % k.m ELSE state.bits END])
                   .apply(lambda h: xor(h, CASE lane.width
                       WHEN 8 THEN (((lane.bits * k.p2 % k.m) << 31) % k.m + ((lane.bits * k.p2 % k.m) >> 33)) * k.p1
                       WHEN 4 THEN lane.bits * k.p1
                       ELSE lane.bits * k.p5 END % k.m))
                   .apply(lambda h: CASE lane.width
                       WHEN 8 THEN ((h << 27) % k.m + (h >> 37)) * k.p1 + k.p4
                       WHEN 4 THEN ((h << 23) % k.m + (h >> 41)) * k.p2 + k.p3
                       ELSE ((h << 11) % k.m + (h >> 53)) * k.p1 END % k.m)
                   .apply(lambda h: if(lane.closes, xor(h, h >> 33) * k.p2 % k.m, h))
                   .apply(lambda h: if(lane.closes, xor(h, h >> 29) * k.p3 % k.m, h))
                   .apply(lambda h: if(lane.closes, xor(h, h >> 32), h))
               )[1]),
               {bits: 42::UHUGEINT, width: 0, opens: 0::UHUGEINT, closes: false}
           ).bits::UBIGINT::BIT::BIGINT AS code_trip
    FROM key_lanes
),
monthly_rows AS NOT MATERIALIZED (
    SELECT * FROM staged s
    WHERE file_month BETWEEN 1 AND 12 AND source_table <> 'yellow_resends'
      AND NOT (source_table = 'yellow_trips' AND EXISTS (
          SELECT 1 FROM yellow_trips_v2 n WHERE n.file_year = s.file_year AND n.file_month = s.file_month))
),
facts AS NOT MATERIALIZED (
    SELECT *,
           struct_pack(
               code_trip, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
               ratecodeid, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount,
               extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
               total_amount, trip_type
           ) AS fact,
           date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds,
           try_cast(fare_amount::VARCHAR AS DECIMAL(18, 2)) AS fare,
           try_cast(tip_amount::VARCHAR AS DECIMAL(18, 2)) AS tip,
           try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total
    FROM (
        SELECT * REPLACE (if(taxi_type = 'green', 'Green', 'Yellow') AS taxi_type)
               RENAME (vendorid AS vendor_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
        FROM staged
    )
),
trips AS NOT MATERIALIZED (
    SELECT * FROM facts WHERE source_table IN ('green_trips', 'yellow_trips')
),
latest_resends AS NOT MATERIALIZED (
    SELECT * FROM facts WHERE source_table = 'yellow_resends'
    QUALIFY revision = max(revision) OVER (PARTITION BY file_year, file_month)
),
-- The codes of the trip records and what they stand for.
code_labels (dimension, code, label) AS (
    VALUES ('dim_vendor', '1', 'Creative Mobile Technologies, LLC'), ('dim_vendor', '2', 'Curb Mobility, LLC'),
           ('dim_vendor', '6', 'Myle Technologies Inc'), ('dim_vendor', '7', 'Helix'),
           ('dim_rate_code', '1', 'Standard rate'), ('dim_rate_code', '2', 'JFK'), ('dim_rate_code', '3', 'Newark'),
           ('dim_rate_code', '4', 'Nassau or Westchester'), ('dim_rate_code', '5', 'Negotiated fare'),
           ('dim_rate_code', '6', 'Group ride'), ('dim_rate_code', '99', 'Null/unknown'),
           ('dim_payment', '0', 'Flex Fare trip'), ('dim_payment', '1', 'Credit card'), ('dim_payment', '2', 'Cash'),
           ('dim_payment', '3', 'No charge'), ('dim_payment', '4', 'Dispute'), ('dim_payment', '5', 'Unknown'),
           ('dim_payment', '6', 'Voided trip'),
           ('dim_store_fwd_flag', 'Y', 'Store and forward trip'),
           ('dim_store_fwd_flag', 'N', 'Not a store and forward trip')
)
