SELECT *, trips / sum(trips) OVER (PARTITION BY service) AS trip_share,
    sum(trips) OVER (PARTITION BY service ORDER BY from_fare) / sum(trips) OVER (PARTITION BY service)
        AS cumulative_share
FROM (
    SELECT service, try_cast(floor(fare_amount) AS BIGINT) // 5 * 5 AS from_fare, count(*) AS trips
    FROM {{trips}}
    GROUP BY ALL)
