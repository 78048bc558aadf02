-- The yellow fact, without ids, after the republished files have been merged into it.
WITH reissued AS (
    WITH records AS (
        SELECT 'yellow' AS service, NULL::DOUBLE AS trip_type_id, * RENAME (
            tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
            payment_type AS payment_type_id)
        FROM yellow_reissues)
    SELECT * FROM {{clean_records}}
)
SELECT * EXCLUDE (edition)
FROM (
    SELECT *, 1 AS edition FROM {{trips}} WHERE service = 'yellow'
    UNION ALL BY NAME
    SELECT *, 2 AS edition FROM reissued)
QUALIFY edition = max(edition) OVER (PARTITION BY vendorid, payment_type_id, pickup_datetime, dropoff_datetime,
    passenger_count, tip_amount, pulocationid, dolocationid, fare_per_mile)
