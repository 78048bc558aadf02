WITH unfit AS (
    SELECT record_id, list(key ORDER BY key) AS keys FROM {{landed_values}} WHERE NOT is_good GROUP BY record_id
)
SELECT record_id, source_file, if(object IS NULL, 'not_an_object', 'bad_value') AS reason,
    coalesce(keys, []) AS bad_keys
FROM {{landed_objects}} LEFT JOIN unfit USING (record_id)
WHERE service IN ('yellow', 'green') AND (object IS NULL OR keys IS NOT NULL)
