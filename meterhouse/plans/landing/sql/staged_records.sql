-- The landed objects of every service whose values are all good, as typed columns.
SELECT record_id, source_file, service,
    max(as_int) FILTER (key = 'VendorID') AS vendorid,
    max(as_int) FILTER (key = 'RatecodeID') AS ratecodeid,
    max(as_bigint) FILTER (key = 'PULocationID') AS pulocationid,
    max(as_bigint) FILTER (key = 'DOLocationID') AS dolocationid,
    max(as_int) FILTER (key = 'passenger_count') AS passenger_count,
    max(as_double) FILTER (key = 'trip_distance') AS trip_distance,
    max(as_double) FILTER (key = 'fare_amount') AS fare_amount,
    max(as_double) FILTER (key = 'extra') AS extra,
    max(as_double) FILTER (key = 'mta_tax') AS mta_tax,
    max(as_double) FILTER (key = 'tip_amount') AS tip_amount,
    max(as_double) FILTER (key = 'tolls_amount') AS tolls_amount,
    max(as_double) FILTER (key = 'improvement_surcharge') AS improvement_surcharge,
    max(as_double) FILTER (key = 'total_amount') AS total_amount,
    max(as_double) FILTER (key = 'congestion_surcharge') AS congestion_surcharge,
    max(as_double) FILTER (key = 'cbd_congestion_fee') AS cbd_congestion_fee,
    max(as_double) FILTER (key = 'Airport_fee') AS airport_fee,
    max(as_double) FILTER (key = 'trip_type') AS trip_type_id,
    max(as_int) FILTER (key = 'payment_type') AS payment_type_id,
    max(as_text) FILTER (key = 'store_and_fwd_flag') AS store_and_fwd_flag,
    max(as_time) FILTER (key LIKE '%pickup_datetime') AS pickup_datetime,
    max(as_time) FILTER (key LIKE '%dropoff_datetime') AS dropoff_datetime
FROM {{landed_objects}} LEFT JOIN {{landed_values}} USING (record_id)
WHERE object IS NOT NULL
GROUP BY record_id, source_file, service
HAVING bool_and(is_good) IS NOT FALSE
