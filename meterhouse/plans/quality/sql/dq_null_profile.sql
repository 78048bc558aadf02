WITH cells AS (
    SELECT 'yellow' AS service, * FROM (
        UNPIVOT (SELECT source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL FROM yellow_trips)
        ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE is_null)
    UNION ALL
    SELECT 'green', * FROM (
        UNPIVOT (SELECT source_file, COLUMNS(* EXCLUDE (source_file)) IS NULL FROM green_trips)
        ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE is_null)
)
SELECT service, source_file, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_rows,
    null_rows / row_count AS null_share
FROM cells
GROUP BY service, source_file, column_name
