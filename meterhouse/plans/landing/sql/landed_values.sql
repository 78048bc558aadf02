-- Each non-null value that a service reads from its landed objects, in every type, and whether it `is_good`.
WITH declared AS (
    SELECT unnest(services) AS service, key, kind
    FROM (SELECT services, unnest(keys) AS key, kind FROM (VALUES
        (['yellow', 'green'], 'int', ['VendorID', 'RatecodeID', 'passenger_count', 'payment_type']),
        (['yellow', 'green'], 'bigint', ['PULocationID', 'DOLocationID']),
        (['yellow', 'green'], 'double', ['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
            'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'cbd_congestion_fee']),
        (['yellow', 'green'], 'text', ['store_and_fwd_flag']),
        (['yellow'], 'double', ['Airport_fee']),
        (['yellow'], 'time', ['tpep_pickup_datetime', 'tpep_dropoff_datetime']),
        (['green'], 'double', ['trip_type']),
        (['green'], 'time', ['lpep_pickup_datetime', 'lpep_dropoff_datetime']),
        (['fhv'], 'bigint', ['PULocationID']),
        (['fhv'], 'time', ['pickup_datetime'])
    ) AS fields(services, kind, keys))
), spelled AS (
    SELECT record_id, key, kind, json_type(object, '/' || key) AS type, json_extract_string(object, '/' || key) AS text,
        if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?\d+(\.\d+)?'), text, NULL) AS number,
        try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT) AS whole
    FROM {{landed_objects}} JOIN declared USING (service)
)
SELECT record_id, key, text AS as_text, try_cast(number AS DOUBLE) AS as_double, whole AS as_bigint,
    try_cast(whole AS INTEGER) AS as_int,
    make_timestamp(if(whole >= epoch_us(TIMESTAMP '0001-01-01') AND whole < epoch_us(TIMESTAMP '10000-01-01'),
        whole, NULL)) AS as_time,
    CASE kind
        WHEN 'text' THEN type = 'VARCHAR'
        WHEN 'double' THEN isfinite(as_double) IS TRUE
        WHEN 'bigint' THEN as_bigint IS NOT NULL
        WHEN 'int' THEN as_int IS NOT NULL
        WHEN 'time' THEN as_time IS NOT NULL
    END AS is_good
FROM spelled
WHERE type != 'NULL'
