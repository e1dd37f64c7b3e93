-- Each listed zone's pickups by service.
SELECT locationid, borough, zone_name, count(*) FILTER (taxi_type = 'Green') AS green_pickups,
       count(*) FILTER (taxi_type = 'Yellow') AS yellow_pickups,
       count(*) FILTER (taxi_type = 'Green' AND trip_type = 2) AS dispatched_pickups,
       green_pickups / nullif(count(taxi_type), 0) AS green_share,
       CASE WHEN green_share IS NULL THEN 'none' WHEN green_pickups = yellow_pickups THEN 'tie'
            WHEN green_pickups > yellow_pickups THEN 'Green' ELSE 'Yellow' END AS leader
FROM zone_lookup LEFT JOIN trips ON pickup_location_id = locationid
GROUP BY locationid, borough, zone_name
