-- The four code lists and the zones in one shape.
SELECT 'dim_location' AS dimension, locationid::VARCHAR AS code, zone_name AS label, borough,
       service_zone FROM zone_lookup
UNION ALL
SELECT dimension, code, label, NULL, NULL FROM code_labels
