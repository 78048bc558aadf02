SELECT * EXCLUDE (stored_trips), trips / sum(trips) OVER in_month AS trip_share,
    revenue / nullif(sum(revenue) OVER in_month, 0) AS revenue_share, stored_trips
FROM (
    SELECT service, pickup_month, vendorid, description AS vendor_name, count(*) AS trips,
        sum(total_amount) AS revenue, count(*) FILTER (store_and_fwd_flag = 'Y') AS stored_trips
    FROM {{trips}} LEFT JOIN {{codes}} ON dimension = 'vendor' AND code = vendorid
    GROUP BY ALL)
WINDOW in_month AS (PARTITION BY service, pickup_month)
