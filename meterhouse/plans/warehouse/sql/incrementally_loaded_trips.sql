-- Both facts, without ids, after loads over the files before 2023, those before 2025, and all.
WITH first_load AS (
    WITH records AS (SELECT * FROM {{raw_trips}} WHERE source_file < service || '_tripdata_2023')
    SELECT * FROM {{clean_records}}
), second_load AS (
    WITH records AS (
        SELECT * FROM {{raw_trips}} AS raw
        WHERE source_file < service || '_tripdata_2025' AND pickup_datetime > (
            SELECT coalesce(max(pickup_datetime), TIMESTAMP '1900-01-01') FROM first_load WHERE service = raw.service))
    SELECT * FROM first_load UNION ALL SELECT * FROM {{clean_records}}
), third_load AS (
    WITH records AS (
        SELECT * FROM {{raw_trips}} AS raw
        WHERE pickup_datetime > (
            SELECT coalesce(max(pickup_datetime), TIMESTAMP '1900-01-01') FROM second_load WHERE service = raw.service))
    SELECT * FROM second_load UNION ALL SELECT * FROM {{clean_records}}
)
SELECT * FROM third_load
