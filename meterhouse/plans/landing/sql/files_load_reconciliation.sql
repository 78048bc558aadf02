WITH downloaded AS (
    SELECT split_part(file_path, '/', 2) AS file_name, size_bytes
    FROM landed_files
    WHERE file_path GLOB 'yellow_tripdata/yellow_tripdata*.parquet'
        OR file_path GLOB 'green_tripdata/green_tripdata*.parquet'
), raw AS (
    SELECT source_file AS file_name, count(*) AS n FROM {{raw_trips}} GROUP BY ALL
), kept AS (
    SELECT source_file AS file_name, count(*) AS n FROM {{trips}} GROUP BY ALL
)
SELECT file_name, size_bytes, coalesce(raw.n, 0) AS raw_rows, coalesce(kept.n, 0) AS fact_rows,
    CASE WHEN raw.n IS NULL THEN 'not_loaded' WHEN size_bytes IS NULL THEN 'file_gone' ELSE 'loaded' END AS status
FROM downloaded FULL JOIN raw USING (file_name) LEFT JOIN kept USING (file_name)
