SELECT service, vendorid, payment_type_id, pickup_datetime, dropoff_datetime, passenger_count, tip_amount,
    pulocationid, dolocationid, fare_per_mile, count(*) AS copies, count(DISTINCT source_file) AS files,
    min(source_file) AS first_file, max(source_file) AS last_file, count(DISTINCT total_amount) > 1 AS totals_differ
FROM {{judged_trips}}
WHERE gate IS NULL
GROUP BY ALL
HAVING count(*) > 1
