-- The raw rows of both services under shared column names.
SELECT 'yellow' AS service, * RENAME (
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    payment_type AS payment_type_id)
FROM yellow_trips
UNION ALL BY NAME
SELECT 'green' AS service, * RENAME (
    lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    payment_type AS payment_type_id, trip_type AS trip_type_id)
FROM green_trips
