SELECT * EXCLUDE (fare_per_mile, fare_per_minute), trips / sum(trips) OVER in_month AS trip_share,
    revenue / nullif(sum(revenue) OVER in_month, 0) AS revenue_share, fare_per_mile, fare_per_minute
FROM (
    SELECT service, pickup_month, ratecodeid, description AS rate_code_desc, count(*) AS trips,
        sum(total_amount) AS revenue,
        sum(if(trip_distance > 0, fare_amount, NULL)) / nullif(sum(trip_distance), 0) AS fare_per_mile,
        sum(fare_amount) / sum(trip_minutes) AS fare_per_minute
    FROM {{trips}} LEFT JOIN {{codes}} ON dimension = 'rate_code' AND code = ratecodeid
    GROUP BY service, pickup_month, ratecodeid, description)
WINDOW in_month AS (PARTITION BY service, pickup_month)
