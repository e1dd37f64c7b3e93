-- Every fact row with the labels of its codes and zones.
SELECT fact.*, v.label AS vendor_name, r.label AS rateid_desc, m.label AS payment_desc, s.label AS store_and_fwd_desc,
       p.borough AS pickup_borough, p.zone_name AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone_name AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM trips
LEFT JOIN code_labels v ON v.dimension = 'dim_vendor' AND v.code = vendor_id::VARCHAR
LEFT JOIN code_labels r ON r.dimension = 'dim_rate_code' AND r.code = ratecodeid::VARCHAR
LEFT JOIN code_labels m ON m.dimension = 'dim_payment' AND m.code = payment_type::VARCHAR
LEFT JOIN code_labels s ON s.dimension = 'dim_store_fwd_flag' AND s.code = store_and_fwd_flag
LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
