SELECT coalesce(service, 'all') AS service, count(*) AS trips, sum(total_amount) AS revenue,
    sum(passenger_count)::BIGINT AS passengers, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
    avg(trip_distance) AS avg_miles, avg(trip_minutes) AS avg_minutes, avg(mph) AS avg_mph
FROM {{trips}}
GROUP BY ROLLUP (service)
