SELECT (3 - grouping(service) - grouping(pickup_month) - grouping(borough_id))::INTEGER AS depth,
    service, pickup_month, borough_id, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount) AS revenue, sum(fare_amount) AS fares, sum(coalesce(tip_amount, 0)) AS tips,
    sum(trip_distance) AS miles, sum(trip_minutes) AS minutes, count(DISTINCT pulocationid) AS pickup_zones
FROM {{trips}} LEFT JOIN {{zone_boroughs}} ON location_id = pulocationid
GROUP BY ROLLUP (service, pickup_month, borough_id)
HAVING count(*) > 0
