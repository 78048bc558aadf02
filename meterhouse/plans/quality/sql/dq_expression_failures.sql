SELECT service, test, source_file, vendorid, pickup_datetime, dropoff_datetime, total_amount
FROM (
    SELECT *, unnest(['pickup_not_future', 'dropoff_not_future', 'total_matches']) AS test, unnest([
        pickup_datetime <= TIMESTAMP '2025-04-15',
        dropoff_datetime <= TIMESTAMP '2025-04-15',
        abs(total_amount - (fare_amount + tip_amount + tolls_amount + extra + mta_tax + improvement_surcharge
            + congestion_surcharge + cbd_congestion_fee + coalesce(airport_fee, 0))) < 0.01]) AS holds
    FROM {{raw_trips}})
WHERE NOT holds
