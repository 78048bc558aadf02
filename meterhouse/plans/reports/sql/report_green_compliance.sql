SELECT pickup_month, vendorid, count(*) AS trips, count(*) FILTER (service_zone = 'Yellow Zone') AS violations,
    count(*) FILTER (service_zone = 'Yellow Zone' AND trip_type_id = 1) AS street_hail_violations,
    count(*) - count(service_zone) AS unknown_zone, violations / trips AS violation_share
FROM {{trips}} LEFT JOIN zone_lookup ON location_id = pulocationid
WHERE service = 'green'
GROUP BY pickup_month, vendorid
