SELECT service, pickup_month, component, sum(coalesce(charge, 0)) AS amount,
    amount / nullif(sum(amount) OVER (PARTITION BY service, pickup_month), 0) AS revenue_share
FROM {{trips}} UNPIVOT INCLUDE NULLS (charge FOR component IN (fare_amount, tip_amount, tolls_amount, extra, mta_tax,
    improvement_surcharge, congestion_surcharge, cbd_congestion_fee, airport_fee))
WHERE service = 'yellow' OR component != 'airport_fee'
GROUP BY service, pickup_month, component
