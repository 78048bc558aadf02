WITH daily AS (
    SELECT service, dateid, count(*) AS n, sum(total_amount) AS total FROM {{trips}} GROUP BY ALL
), calendar AS (
    SELECT service, unnest(generate_series(min(dateid), max(dateid), INTERVAL 1 DAY))::DATE AS dateid
    FROM daily GROUP BY service
)
SELECT service, dateid, coalesce(n, 0) AS trips, coalesce(total, 0) AS revenue,
    avg(coalesce(n, 0)) OVER (PARTITION BY service ORDER BY dateid ROWS 6 PRECEDING) AS avg_trips_7d
FROM calendar LEFT JOIN daily USING (service, dateid)
