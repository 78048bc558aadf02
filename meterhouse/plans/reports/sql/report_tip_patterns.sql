SELECT service, service_zone, hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips, avg(coalesce(tip_amount, 0)) AS avg_tip,
    sum(coalesce(tip_amount, 0)) / sum(fare_amount) AS tip_rate
FROM {{trips}} LEFT JOIN zone_lookup ON location_id = pulocationid
WHERE payment_type_id = 1 AND fare_amount > 0
GROUP BY ALL
