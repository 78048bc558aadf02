WITH records AS {{raw_trips}}
SELECT * FROM {{daily_control_totals}}
