WITH monthly AS (
    SELECT service, pickup_month, day(last_day(pickup_month)) AS days, count(*) AS n FROM {{trips}} GROUP BY ALL
), overall AS (
    SELECT service, sum(n) / sum(days) AS level FROM monthly GROUP BY service
)
SELECT service, month(pickup_month)::INTEGER AS month_of_year, count(*) AS years, sum(n)::BIGINT AS trips,
    sum(n) / sum(days) AS trips_per_day, trips_per_day / level AS season_index
FROM monthly JOIN overall USING (service)
GROUP BY service, month_of_year, level
