SELECT source_file, vendorid, count(*) AS records, count(gate) AS invalid,
    count(*) FILTER (gate = 'times_present') AS missing_time,
    count(*) FILTER (pickup_datetime < strptime(source_file, 'yellow_tripdata_%Y-%m.parquet')) AS late,
    invalid * 5 > records AS alert
FROM {{judged_trips}}
WHERE service = 'yellow'
GROUP BY source_file, vendorid
