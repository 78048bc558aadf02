WITH codes AS {{codes}},
zones AS (SELECT * FROM {{zone_boroughs}} LEFT JOIN boroughs USING (borough_id))
SELECT service, vendorid, payment_type_id, pickup_datetime, dropoff_datetime, passenger_count, tip_amount,
    pulocationid, dolocationid, fare_per_mile, total_amount,
    (SELECT description FROM codes WHERE dimension = 'vendor' AND code = vendorid) AS vendor_name,
    (SELECT description FROM codes WHERE dimension = 'payment_type' AND code = payment_type_id) AS payment_type_desc,
    (SELECT description FROM codes WHERE dimension = 'rate_code' AND code = ratecodeid) AS rate_code_desc,
    (SELECT description FROM codes WHERE dimension = 'trip_type' AND code = trip_type_id) AS trip_type_desc,
    pickup.zone_name AS pickup_zone, pickup.service_zone AS pickup_service_zone, pickup.borough AS pickup_borough,
    dropoff.zone_name AS dropoff_zone, dropoff.service_zone AS dropoff_service_zone, dropoff.borough AS dropoff_borough
FROM {{trips}}
LEFT JOIN zones AS pickup ON pickup.location_id = pulocationid
LEFT JOIN zones AS dropoff ON dropoff.location_id = dolocationid
