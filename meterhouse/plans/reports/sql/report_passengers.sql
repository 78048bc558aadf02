SELECT service, passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY service) AS trip_share,
    avg(trip_distance) AS avg_miles, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
    sum(total_amount) / sum(passenger_count) AS revenue_per_passenger,
    count(*) FILTER (isodow(dateid) > 5) AS weekend_trips
FROM {{trips}}
GROUP BY service, passenger_count
