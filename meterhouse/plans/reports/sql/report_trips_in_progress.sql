-- The number under way can only peak at a pickup or at midnight.
WITH steps AS (
    SELECT service, unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS step
    FROM {{trips}}
), levels AS (
    SELECT service, instant::DATE AS service_date,
        (sum(step) OVER (PARTITION BY service ORDER BY instant))::BIGINT AS peak_trips, instant AS peak_at
    FROM steps
)
SELECT * FROM levels
WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY service, service_date ORDER BY peak_trips DESC, peak_at) = 1
