SELECT dateid, pulocationid, count(*) AS trips, sum(total_amount) AS revenue, sum(coalesce(tolls_amount, 0)) AS tolls
FROM {{trips_with_reissues}}
GROUP BY ALL
