-- Each zone once, with the borough that its trips are counted under.
SELECT location_id, zone_name, service_zone, min(borough_id) AS borough_id
FROM {{dim_zone_lookup}}
GROUP BY ALL
