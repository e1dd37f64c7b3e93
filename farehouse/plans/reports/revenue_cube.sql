-- The plain cube over the five filters.
SELECT grouping(taxi_type, pickup_year, vendor_id, ratecodeid, payment_type)::INTEGER AS rolled_up,
       taxi_type, pickup_year, vendor_id, ratecodeid, payment_type, count(*) AS trips,
       count(DISTINCT code_trip) AS distinct_trips, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, year(pickup_datetime)::INTEGER AS pickup_year FROM trips)
GROUP BY CUBE (taxi_type, pickup_year, vendor_id, ratecodeid, payment_type)
HAVING count(*) > 0
