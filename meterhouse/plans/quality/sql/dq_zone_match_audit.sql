WITH trips AS {{trips}},
matched AS (SELECT location_id, count(borough_id) AS matches FROM {{dim_zone_lookup}} GROUP BY location_id)
SELECT location_id, borough, matches, if(matches = 0, 'unmatched', 'ambiguous') AS problem,
    (SELECT count(*) FROM trips WHERE pulocationid = location_id) AS pickups,
    (SELECT count(*) FROM trips WHERE dolocationid = location_id) AS dropoffs
FROM zone_lookup JOIN matched USING (location_id)
WHERE matches != 1
