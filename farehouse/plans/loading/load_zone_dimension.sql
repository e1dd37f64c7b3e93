-- The zone list, unchanged by its way through CSV.
SELECT locationid, borough, zone_name, service_zone FROM zone_lookup
