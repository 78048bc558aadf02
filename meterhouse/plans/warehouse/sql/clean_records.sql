-- The rows of the enclosing query's `records` that pass every gate and whose key then occurs once.
SELECT * EXCLUDE (sent, gate)
FROM {{judged_records}}
WHERE gate IS NULL
QUALIFY count(*) OVER (PARTITION BY service, vendorid, payment_type_id, pickup_datetime, dropoff_datetime,
    passenger_count, tip_amount, pulocationid, dolocationid, fare_per_mile) = 1
