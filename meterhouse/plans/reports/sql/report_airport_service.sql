SELECT location_id, direction, hour(pickup_datetime)::INTEGER AS pickup_hour, zone_name, count(*) AS trips,
    avg(fare_amount) AS avg_fare, avg(trip_minutes) AS avg_minutes, avg(trip_distance) AS avg_miles,
    count(*) FILTER (airport_fee > 0) AS fee_trips, sum(coalesce(airport_fee, 0)) AS airport_fees
FROM {{trips}} UNPIVOT (location_id FOR direction IN (pulocationid AS 'from', dolocationid AS 'to'))
JOIN zone_lookup USING (location_id)
WHERE service = 'yellow' AND service_zone = 'Airports'
GROUP BY ALL
