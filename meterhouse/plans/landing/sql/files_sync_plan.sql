WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', DATE '2025-04-15' - 5 * 365), DATE '2025-04-15',
        INTERVAL 1 MONTH))::DATE AS file_month
), expected AS (
    SELECT unnest(['yellow_tripdata', 'green_tripdata', 'fhv_tripdata', 'fhvhv_tripdata']) AS data_type, file_month
    FROM months
), named AS (
    SELECT *, data_type || strftime(file_month, '_%Y-%m.parquet') AS file_name FROM expected
)
SELECT data_type, file_month, file_name, size_bytes, CASE
    WHEN size_bytes IS NULL THEN 'missing'
    WHEN size_bytes > 0 AND size_bytes = remote_bytes THEN 'present'
    ELSE 'refetch'
END AS status
FROM named LEFT JOIN landed_files ON file_path = data_type || '/' || file_name
