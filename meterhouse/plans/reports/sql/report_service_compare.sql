SELECT service, trip_type_id, year(dateid)::INTEGER AS pickup_year, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_year) AS market_share,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_miles, avg(trip_minutes) AS avg_minutes,
    sum(total_amount) / sum(trip_hours) AS revenue_per_hour,
    sum(total_amount) / nullif(sum(trip_distance), 0) AS revenue_per_mile
FROM {{trips}}
GROUP BY service, trip_type_id, pickup_year
