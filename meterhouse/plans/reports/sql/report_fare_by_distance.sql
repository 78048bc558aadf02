SELECT service, floor(trip_distance)::INTEGER AS from_mile, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service) AS trip_share,
    avg(fare_amount) AS avg_fare, avg(trip_minutes) AS avg_minutes, avg(fare_per_mile) AS avg_fare_per_mile
FROM {{trips}}
GROUP BY service, from_mile
