SELECT service, source_file, coalesce(gate, 'unique_key') AS gate, sent.vendorid, sent.pickup_datetime,
    sent.dropoff_datetime, sent.pulocationid, sent.dolocationid, sent.passenger_count, sent.trip_distance,
    sent.fare_amount, sent.total_amount
FROM (
    SELECT *, count(*) OVER (PARTITION BY service, gate, vendorid, payment_type_id, pickup_datetime, dropoff_datetime,
        passenger_count, tip_amount, pulocationid, dolocationid, fare_per_mile) AS copies
    FROM {{judged_trips}})
WHERE gate IS NOT NULL OR copies > 1
