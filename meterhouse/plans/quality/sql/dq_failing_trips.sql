-- The gates leave no trip that could fail any other test.
SELECT service, failure.*, vendorid, payment_type_id, pickup_datetime, dropoff_datetime, passenger_count, tip_amount,
    pulocationid, dolocationid, fare_per_mile
FROM {{trips}}, (SELECT coalesce(list(location_id), []) AS zone_ids FROM zone_lookup), LATERAL (
    SELECT column_name, test, out_of_range
    FROM (VALUES
        ('vendorid', 'not_null', NULL, vendorid IS NULL),
        ('pulocationid', 'relationships', NULL, NOT list_contains(zone_ids, pulocationid)),
        ('dolocationid', 'relationships', NULL, NOT list_contains(zone_ids, dolocationid)),
        ('vendorid', 'relationships', NULL, vendorid NOT IN (1, 2, 6, 7)),
        ('ratecodeid', 'relationships', NULL, ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
        ('payment_type_id', 'relationships', NULL, payment_type_id NOT BETWEEN 0 AND 6),
        ('trip_type_id', 'relationships', NULL, trip_type_id NOT IN (1, 2)),
        ('vendorid', 'accepted_values', NULL, vendorid NOT IN (1, 2)),
        ('ratecodeid', 'accepted_values', NULL, ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
        ('payment_type_id', 'accepted_values', NULL, payment_type_id NOT BETWEEN 1 AND 6),
        ('trip_type_id', 'accepted_values', NULL, trip_type_id NOT IN (1, 2)),
        ('store_and_fwd_flag', 'accepted_values', NULL, store_and_fwd_flag NOT IN ('Y', 'N')),
        ('fare_amount', 'between', fare_amount, fare_amount > 5000),
        ('tip_amount', 'between', tip_amount, tip_amount < 0),
        ('tolls_amount', 'between', tolls_amount, tolls_amount < 0),
        ('airport_fee', 'between', airport_fee, airport_fee NOT BETWEEN 0 AND 5)
    ) AS checks(column_name, test, out_of_range, fails)
    WHERE fails
) AS failure
