WITH records AS {{staged_records}}
SELECT * FROM {{daily_control_totals}}
