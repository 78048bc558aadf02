SELECT source_table, column_name, row_count, failures, failures = 0 AS passed
FROM (
    SELECT 'yellow_trips' AS source_table, count(*) AS row_count,
        row_count - count(tpep_pickup_datetime) AS pickup_datetime,
        row_count - count(tpep_dropoff_datetime) AS dropoff_datetime
    FROM yellow_trips
    UNION ALL
    SELECT 'green_trips', count(*), count(*) - count(lpep_pickup_datetime), count(*) - count(lpep_dropoff_datetime)
    FROM green_trips
) UNPIVOT (failures FOR column_name IN (pickup_datetime, dropoff_datetime))
