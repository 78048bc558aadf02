SELECT *, bool_and(stale) OVER (PARTITION BY service) AS service_stale
FROM (
    SELECT service, vendorid, max(pickup_datetime) AS last_pickup,
        date_diff('microsecond', last_pickup, TIMESTAMP '2025-04-15') / 3600e6 AS lag_hours, lag_hours > 744 AS stale
    FROM {{trips}}
    GROUP BY service, vendorid)
