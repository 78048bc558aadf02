-- Every raw row of both services with the first gate that it fails, repeated keys aside.
WITH records AS {{raw_trips}}
SELECT * FROM {{judged_records}}
