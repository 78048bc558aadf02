WITH history AS (
    SELECT service, dateid, trips, count(*) OVER weeks AS days, sum(trips) OVER weeks AS total,
        sum(trips * trips) OVER weeks AS squares, stddev_pop(trips) OVER weeks AS sd_trips
    FROM {{report_daily_volume}}
    WINDOW weeks AS (PARTITION BY service ORDER BY dateid ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT service, dateid, trips, total / 28 AS mean_trips, sd_trips, CASE
    WHEN (28 * trips - total) * (28 * trips - total) <= 9 * (28 * squares - total * total) THEN 'normal'
    WHEN trips < mean_trips THEN 'low'
    ELSE 'high'
END AS status
FROM history
WHERE days = 28
