WITH monthly AS (
    SELECT service, pickup_month, count(*) AS trips,
        sum(coalesce(congestion_surcharge, 0)) AS surcharge_total, sum(coalesce(cbd_congestion_fee, 0)) AS cbd_total,
        count(*) FILTER (congestion_surcharge > 0) / count(*) AS surcharge_share,
        count(*) FILTER (cbd_congestion_fee > 0) / count(*) AS cbd_share
    FROM {{trips}}
    GROUP BY service, pickup_month
)
SELECT now.*, now.surcharge_total / nullif(earlier.surcharge_total, 0) AS surcharge_ratio
FROM monthly AS now
LEFT JOIN monthly AS earlier
    ON earlier.service = now.service AND earlier.pickup_month = now.pickup_month - INTERVAL 1 MONTH
