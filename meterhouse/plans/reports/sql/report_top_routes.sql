WITH routes AS (
    SELECT service, pickup_month, pulocationid, dolocationid, count(*) AS trips, avg(fare_amount) AS avg_fare,
        avg(trip_minutes) AS avg_minutes
    FROM {{trips}}
    GROUP BY ALL
)
SELECT service, pickup_month,
    (row_number() OVER (PARTITION BY service, pickup_month ORDER BY trips DESC, pulocationid, dolocationid))::INTEGER
        AS route_rank,
    pulocationid, dolocationid, pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone,
    trips, avg_fare, avg_minutes
FROM routes
LEFT JOIN zone_lookup AS pickup ON pickup.location_id = pulocationid
LEFT JOIN zone_lookup AS dropoff ON dropoff.location_id = dolocationid
QUALIFY route_rank <= 10
