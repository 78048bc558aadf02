WITH fact AS (SELECT * FROM {{trips}} WHERE service = 'green')
SELECT * REPLACE (replace(column_name, 'trip_id', 'green_id') AS column_name)
FROM {{fact_test_results}}
WHERE column_name != 'airport_fee'
