WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS in_file FROM {{landed_objects}} WHERE object IS NOT NULL
), fields AS (
    SELECT service, source_file, in_file, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS type
    FROM objects
)
SELECT source_file, field_name, count(*) AS records,
    count(*) FILTER (type = 'NULL') AS null_values,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (type = 'VARCHAR') AS string_values,
    count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
    in_file - count(*) AS absent,
    row_number() OVER (PARTITION BY service, field_name ORDER BY source_file) = 1 AS is_new
FROM fields
GROUP BY service, source_file, in_file, field_name
