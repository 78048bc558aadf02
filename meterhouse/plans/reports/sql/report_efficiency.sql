SELECT service, hour(pickup_datetime)::INTEGER AS pickup_hour, metric, count(*) AS trips, avg(value) AS mean_value,
    quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90
FROM {{trips}} UNPIVOT (value FOR metric IN (mph, trip_minutes, fare_per_mile))
GROUP BY ALL
