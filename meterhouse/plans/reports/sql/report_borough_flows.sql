WITH zones AS {{zone_boroughs}},
positions AS {{dim_borough}},
flows AS (
    SELECT service, pickup.borough_id AS pickup_borough_id, dropoff.borough_id AS dropoff_borough_id,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM {{trips}}
    LEFT JOIN zones AS pickup ON pickup.location_id = pulocationid
    LEFT JOIN zones AS dropoff ON dropoff.location_id = dolocationid
    GROUP BY ALL
)
SELECT flows.*, trips / sum(trips) OVER (PARTITION BY service, pickup_borough_id) AS outflow_share,
    pickup.map_lat AS pickup_lat, pickup.map_lon AS pickup_lon,
    dropoff.map_lat AS dropoff_lat, dropoff.map_lon AS dropoff_lon
FROM flows
LEFT JOIN positions AS pickup ON pickup.borough_id = pickup_borough_id
LEFT JOIN positions AS dropoff ON dropoff.borough_id = dropoff_borough_id
