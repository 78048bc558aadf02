WITH listed AS (
    SELECT split_part(file_path, '/', 1) AS data_type, size_bytes,
        if(file_path LIKE '%.parquet', split_part(file_path, '/', 2), NULL) AS name
    FROM landed_files
)
SELECT data_type, count(name) AS files, sum(if(name IS NULL, 0, size_bytes))::BIGINT AS total_bytes,
    total_bytes / 1073741824 AS total_gb, min(name) AS first_file, max(name) AS last_file,
    coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL AND size_bytes < 1000), []) AS suspect_files
FROM listed
WHERE data_type IN ('yellow_tripdata', 'green_tripdata', 'fhv_tripdata', 'fhvhv_tripdata')
GROUP BY data_type
