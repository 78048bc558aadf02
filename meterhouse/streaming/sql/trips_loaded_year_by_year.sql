-- The trips that one incremental load per year of files stores, without ids.
-- Copies of a key have the same pickup time, so a mark never separates them.
WITH yearly AS (
    SELECT * EXCLUDE (sent, gate), regexp_extract(source_file, '_(\d{4})-', 1)::INTEGER AS file_year
    FROM {{judged_trips}}
    WHERE gate IS NULL
    QUALIFY count(*) OVER (PARTITION BY service, file_year, vendorid, payment_type_id, pickup_datetime,
        dropoff_datetime, passenger_count, tip_amount, pulocationid, dolocationid, fare_per_mile) = 1
)
SELECT * EXCLUDE (file_year)
FROM yearly
WINDOW earlier_years AS (PARTITION BY service ORDER BY file_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY pickup_datetime > coalesce(max(pickup_datetime) OVER earlier_years, TIMESTAMP '1900-01-01')
