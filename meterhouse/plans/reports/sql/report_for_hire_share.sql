SELECT year(pickup_datetime)::INTEGER AS pickup_year, pulocationid,
    count(*) FILTER (service = 'yellow') AS yellow_pickups, count(*) FILTER (service = 'green') AS green_pickups,
    count(*) FILTER (service = 'fhv') AS for_hire_pickups, (yellow_pickups + green_pickups) / count(*) AS taxi_share
FROM {{staged_records}}
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY pickup_year, pulocationid
