WITH moves AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id,
        unnest([hour(pickup_datetime), hour(dropoff_datetime)]) AS hour_of_day, unnest([-1, 1]) AS step
    FROM {{trips}}
), hours AS (
    SELECT location_id, unnest(range(24))::INTEGER AS hour_of_day FROM (SELECT DISTINCT location_id FROM moves)
)
SELECT *, (sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT AS running_net
FROM (
    SELECT location_id, hour_of_day, count(*) FILTER (step = -1) AS departures, count(*) FILTER (step = 1) AS arrivals,
        arrivals - departures AS net_arrivals
    FROM hours LEFT JOIN moves USING (location_id, hour_of_day)
    GROUP BY location_id, hour_of_day)
