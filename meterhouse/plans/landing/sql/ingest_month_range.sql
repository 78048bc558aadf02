WITH months AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS file_month
), wanted AS (
    SELECT unnest(['yellow', 'green']) AS service, file_month FROM months
)
SELECT wanted.service, file_month, count(source_file) AS row_count,
    count(*) FILTER (date_trunc('month', pickup_datetime) != file_month) AS out_of_month,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    if(row_count = 0, 'missing', 'ok') AS status
FROM wanted LEFT JOIN {{raw_trips}} ON source_file = wanted.service || strftime(file_month, '_tripdata_%Y-%m.parquet')
GROUP BY wanted.service, file_month
