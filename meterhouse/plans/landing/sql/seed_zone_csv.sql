WITH split AS (
    SELECT line_no, regexp_extract(regexp_replace(line_text, '\r$', ''),
        '^(\d+|"\d+")' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$', ['id', 'borough', 'name', 'area']) AS line
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
), unquoted AS (
    SELECT line_no, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN [line.id, line.borough, line.name, line.area]] AS fields
    FROM split
)
SELECT line_no, try_cast(fields[1] AS BIGINT) AS location_id, fields[2] AS borough, fields[3] AS zone_name,
    fields[4] AS service_zone
FROM unquoted
WHERE location_id IS NOT NULL
