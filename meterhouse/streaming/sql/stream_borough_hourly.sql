SELECT service, date_trunc('hour', pickup_datetime) AS hour_start, borough_id, count(*) AS trips,
    sum(total_amount) AS revenue
FROM {{judged_trips}} LEFT JOIN {{zone_boroughs}} ON location_id = pulocationid
WHERE gate IS NULL
GROUP BY ALL
