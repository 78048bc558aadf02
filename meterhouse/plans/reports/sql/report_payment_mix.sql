SELECT *, trips / sum(trips) OVER in_month AS trip_share,
    revenue / nullif(sum(revenue) OVER in_month, 0) AS revenue_share
FROM (
    SELECT service, pickup_month, payment_type_id, description AS payment_type_desc, count(*) AS trips,
        sum(total_amount) AS revenue
    FROM {{trips}} LEFT JOIN {{codes}} ON dimension = 'payment_type' AND code = payment_type_id
    GROUP BY ALL)
WINDOW in_month AS (PARTITION BY service, pickup_month)
