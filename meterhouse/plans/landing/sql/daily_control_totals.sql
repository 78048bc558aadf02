-- Figures per service and day of the facts that the enclosing query's `records` give.
SELECT service, dateid, count(*) AS trips, sum(total_amount) AS revenue, sum(trip_distance) AS miles,
    sum(passenger_count)::BIGINT AS passengers, count(*) - count(vendorid) AS no_vendor,
    max(pickup_datetime) AS last_pickup
FROM {{clean_records}}
GROUP BY service, dateid
