-- Each row of the enclosing query's `records` with defaults, rounding, measures, the values as `sent`,
-- and the first `gate` that it fails.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(ratecodeid, 99) AS ratecodeid,
        coalesce(payment_type_id, 5) AS payment_type_id,
        coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
        coalesce(tip_amount, if(service = 'green', 0, NULL)) AS tip_amount,
        coalesce(tolls_amount, if(service = 'green', 0, NULL)) AS tolls_amount,
        try_cast(round(trip_type_id) AS INTEGER) AS trip_type_id),
        records AS sent, list_value(*COLUMNS('_amount|_surcharge|_fee|extra|mta_tax|distance')) AS amounts
    FROM records
), rounded AS (
    SELECT service, source_file, sent, vendorid, ratecodeid, payment_type_id, trip_type_id, store_and_fwd_flag,
        pickup_datetime, dropoff_datetime, passenger_count, pulocationid, dolocationid,
        if(service = 'green',
            try_cast(COLUMNS('_amount|_surcharge|_fee|extra|mta_tax|distance')::VARCHAR AS DECIMAL(10, 2))::DOUBLE,
            COLUMNS('_amount|_surcharge|_fee|extra|mta_tax|distance')),
        service = 'yellow' OR trip_type_id IS NOT NULL AND list_bool_and([
            amount IS NULL OR try_cast(amount::VARCHAR AS DECIMAL(10, 2)) IS NOT NULL FOR amount IN amounts]) AS fits,
        date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
    FROM filled
), measured AS (
    SELECT *, pickup_datetime::DATE AS dateid, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        seconds / 60 AS trip_minutes, seconds / 3600 AS trip_hours,
        if(trip_distance > 0, trip_distance / (seconds / 3600), NULL) AS mph,
        if(trip_distance > 0, fare_amount / trip_distance, NULL) AS fare_per_mile,
        [coalesce(charge, 0) FOR charge IN [fare_amount, tip_amount, tolls_amount, extra, mta_tax,
            improvement_surcharge, congestion_surcharge, cbd_congestion_fee, airport_fee]] AS charges
    FROM rounded
)
SELECT * EXCLUDE (fits, charges), CASE
    WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'times_present'
    WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'zones_present'
    WHEN service = 'green' AND sent.trip_type_id IS NULL THEN 'trip_type_present'
    WHEN year(pickup_datetime) < 2021 THEN 'from_2021'
    WHEN (sent.trip_distance >= 0 AND sent.fare_amount >= 0 AND sent.total_amount >= 0) IS NOT TRUE THEN 'non_negative'
    WHEN (passenger_count BETWEEN 1 AND 8) IS NOT TRUE THEN 'passengers'
    WHEN pickup_datetime >= dropoff_datetime THEN 'time_order'
    WHEN dropoff_datetime >= TIMESTAMP '2025-04-15' THEN 'not_future'
    WHEN NOT fits OR trip_distance > 100 THEN 'max_distance'
    WHEN trip_minutes NOT BETWEEN 1 AND 480 THEN 'duration'
    WHEN mph NOT BETWEEN 1 AND 80 THEN 'speed'
    WHEN fare_per_mile NOT BETWEEN 0.5 AND 20 THEN 'fare_per_mile'
    WHEN if(service = 'green',
        round(total_amount * 100) != list_sum([round(charge * 100) FOR charge IN charges]),
        abs(total_amount - list_reduce(charges, lambda so_far, charge: so_far + charge)) >= 0.01) THEN 'total_matches'
END AS gate
FROM measured
