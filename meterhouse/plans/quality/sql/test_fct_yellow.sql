WITH fact AS (SELECT * FROM {{trips}} WHERE service = 'yellow')
SELECT * REPLACE (replace(column_name, 'trip_id', 'yellow_id') AS column_name)
FROM {{fact_test_results}}
WHERE column_name != 'trip_type_id'
