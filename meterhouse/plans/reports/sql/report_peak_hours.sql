SELECT *, trips / sum(trips) OVER (PARTITION BY service) AS trip_share,
    row_number() OVER (PARTITION BY service, weekday ORDER BY trips DESC, pickup_hour) = 1 AS is_peak
FROM (
    SELECT service, isodow(dateid)::INTEGER AS weekday, hour(pickup_datetime)::INTEGER AS pickup_hour,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM {{trips}}
    GROUP BY ALL)
