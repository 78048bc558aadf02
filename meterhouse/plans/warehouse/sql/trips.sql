-- The rows of both facts, without ids.
WITH records AS {{raw_trips}}
SELECT * FROM {{clean_records}}
