WITH monthly AS (
    SELECT service, pickup_month, count(*) AS trips, sum(total_amount) AS revenue FROM {{trips}} GROUP BY ALL
)
SELECT now.*, earlier.trips AS prior_trips, earlier.revenue AS prior_revenue, now.trips - earlier.trips AS trips_delta,
    now.trips / earlier.trips - 1 AS trips_growth, now.revenue / nullif(earlier.revenue, 0) - 1 AS revenue_growth
FROM monthly AS now
LEFT JOIN monthly AS earlier
    ON earlier.service = now.service AND earlier.pickup_month = now.pickup_month - INTERVAL 1 YEAR
