-- Neighbouring pickups of a vendor that lie more than six hours apart.
SELECT taxi_type, vendor_id,
       lag(pickup_datetime) OVER (PARTITION BY taxi_type, vendor_id ORDER BY pickup_datetime) AS gap_start,
       pickup_datetime AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM trips
WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
QUALIFY gap_hours > 6
