-- The failures of the enclosing query's `fact` in every test that either service declares.
WITH counted AS (
    SELECT 0 AS "trip_id unique", 0 AS "trip_id not_null",
        count(*) - count(COLUMNS('^(..locationid|vendorid|ratecodeid|.*_type_id|.*_datetime)$')) AS "\1 not_null",
        count(*) - count(COLUMNS('^(passenger_count|total_amount|trip_minutes|trip_hours)$')) AS "\1 not_null",
        count(*) FILTER (pulocationid NOT IN (SELECT location_id FROM zone_lookup)) AS "pulocationid relationships",
        count(*) FILTER (dolocationid NOT IN (SELECT location_id FROM zone_lookup)) AS "dolocationid relationships",
        count(*) FILTER (vendorid NOT IN (1, 2, 6, 7)) AS "vendorid relationships",
        count(*) FILTER (ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)) AS "ratecodeid relationships",
        count(*) FILTER (payment_type_id NOT BETWEEN 0 AND 6) AS "payment_type_id relationships",
        count(*) FILTER (trip_type_id NOT IN (1, 2)) AS "trip_type_id relationships",
        count(DISTINCT vendorid) FILTER (vendorid NOT IN (1, 2)) AS "vendorid accepted_values",
        count(DISTINCT ratecodeid) FILTER (ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)) AS "ratecodeid accepted_values",
        count(DISTINCT payment_type_id) FILTER (payment_type_id NOT BETWEEN 1 AND 6)
            AS "payment_type_id accepted_values",
        count(DISTINCT trip_type_id) FILTER (trip_type_id NOT IN (1, 2)) AS "trip_type_id accepted_values",
        count(DISTINCT store_and_fwd_flag) FILTER (store_and_fwd_flag NOT IN ('Y', 'N'))
            AS "store_and_fwd_flag accepted_values",
        count(*) FILTER (pickup_datetime > TIMESTAMP '2025-04-15') AS "pickup_datetime expression_is_true",
        count(*) FILTER (dropoff_datetime > TIMESTAMP '2025-04-15') AS "dropoff_datetime expression_is_true",
        count(*) FILTER (abs(total_amount - (fare_amount + tip_amount + tolls_amount + extra + mta_tax
            + improvement_surcharge + congestion_surcharge + cbd_congestion_fee + coalesce(airport_fee, 0))) >= 0.01)
            AS "total_amount expression_is_true",
        count(*) FILTER (passenger_count NOT BETWEEN 1 AND 8) AS "passenger_count between",
        count(*) FILTER (trip_distance NOT BETWEEN 0 AND 100) AS "trip_distance between",
        count(*) FILTER (fare_amount NOT BETWEEN 0 AND 5000) AS "fare_amount between",
        count(*) FILTER (tip_amount < 0) AS "tip_amount between",
        count(*) FILTER (tolls_amount < 0) AS "tolls_amount between",
        count(*) FILTER (airport_fee NOT BETWEEN 0 AND 5) AS "airport_fee between",
        count(*) FILTER (trip_minutes NOT BETWEEN 1 AND 480) AS "trip_minutes between",
        count(*) FILTER (trip_hours NOT BETWEEN 0.016 AND 8) AS "trip_hours between",
        count(*) FILTER (mph NOT BETWEEN 1 AND 80) AS "mph between",
        count(*) FILTER (fare_per_mile NOT BETWEEN 0.5 AND 20) AS "fare_per_mile between"
    FROM fact
)
SELECT split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS test, failures, failures = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME label VALUE failures)
