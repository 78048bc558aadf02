WITH valid AS (
    SELECT service, source_file, pickup_datetime FROM {{judged_trips}} WHERE gate IS NULL
), files AS (
    SELECT service, source_file, max(pickup_datetime) AS max_pickup FROM valid GROUP BY ALL
), marks AS (
    SELECT *, (
        SELECT coalesce(max(max_pickup), TIMESTAMP '1900-01-01') FROM files AS earlier
        WHERE earlier.service = files.service AND earlier.source_file < files.source_file) AS mark
    FROM files
)
SELECT service, source_file, count(*) AS valid_rows, max_pickup, mark,
    count(*) FILTER (pickup_datetime <= mark) AS late_rows,
    min(pickup_datetime) FILTER (pickup_datetime <= mark) AS oldest_late_pickup
FROM valid JOIN marks USING (service, source_file)
GROUP BY service, source_file, max_pickup, mark
