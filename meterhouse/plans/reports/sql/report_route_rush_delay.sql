SELECT pulocationid, dolocationid, count(*) FILTER (rush) AS rush_trips, count(*) FILTER (NOT rush) AS other_trips,
    sum(trip_distance) FILTER (rush) / sum(trip_hours) FILTER (rush) AS rush_mph,
    sum(trip_distance) FILTER (NOT rush) / sum(trip_hours) FILTER (NOT rush) AS other_mph,
    other_mph / rush_mph AS slowdown
FROM (SELECT *, isodow(dateid) <= 5 AND hour(pickup_datetime) IN (16, 17, 18, 19) AS rush FROM {{trips}})
WHERE trip_distance > 0
GROUP BY pulocationid, dolocationid
