-- Each zone's runs of consecutive lists with equal labels, and the trip ends that fall into them.
WITH entries AS (
    SELECT NULL::TIMESTAMP AS effective_at, locationid, borough, zone_name, service_zone FROM zone_lookup
    UNION ALL
    SELECT effective_at, locationid, borough, zone_name, service_zone FROM zone_editions
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY effective_at, locationid)
),
lists AS (
    SELECT effective_at AS starts, lead(effective_at) OVER by_time AS ends, row_number() OVER by_time AS number
    FROM (SELECT DISTINCT effective_at FROM entries)
    WINDOW by_time AS (ORDER BY effective_at NULLS FIRST)
),
runs AS (
    SELECT *,
           number - row_number() OVER (PARTITION BY locationid, borough, zone_name, service_zone ORDER BY number) AS run
    FROM entries JOIN lists ON starts IS NOT DISTINCT FROM effective_at
),
versions AS (
    SELECT locationid, (row_number() OVER (PARTITION BY locationid ORDER BY min(number)))::INTEGER AS version,
           borough, zone_name, service_zone,
           first(starts ORDER BY number) AS valid_from, last(ends ORDER BY number) AS valid_to
    FROM runs
    GROUP BY locationid, borough, zone_name, service_zone, run
),
trip_ends AS (
    SELECT pickup_datetime, unnest([pickup_location_id, dropoff_location_id]) AS id, unnest([true, false]) AS is_pickup
    FROM trips
)
SELECT versions.*, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM versions LEFT JOIN trip_ends
    ON id = locationid
    AND pickup_datetime >= coalesce(valid_from, '-infinity') AND pickup_datetime < coalesce(valid_to, 'infinity')
GROUP BY ALL
