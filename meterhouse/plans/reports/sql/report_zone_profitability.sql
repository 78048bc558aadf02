WITH trips AS {{trips}},
rates AS (
    SELECT years.service, pickup_year,
        first(COLUMNS('per_|_rate') ORDER BY COLUMNS('per_|_rate') IS NULL, cost_year DESC, cost_id DESC)
    FROM (SELECT DISTINCT service, year(dateid) AS pickup_year FROM trips) AS years
    LEFT JOIN operating_costs AS costs ON lower(trim(costs.service)) = years.service AND cost_year <= pickup_year
    GROUP BY years.service, pickup_year
), totals AS (
    SELECT service, pulocationid, zone_name, service_zone, count(*) AS trips, sum(total_amount) AS revenue,
        sum(total_amount - list_sum([fare_amount, extra, tip_amount, tolls_amount])) AS levies,
        sum(coalesce(tolls_amount, 0)) AS tolls, sum(trip_distance * coalesce(cost_per_mile, 0.60)) AS distance_cost,
        sum(trip_hours * coalesce(cost_per_hour, 25)) AS time_cost,
        sum(if(payment_type_id = 1, total_amount * coalesce(card_fee_rate, 0.03), 0)) AS card_fees,
        revenue - levies - tolls - distance_cost - time_cost - card_fees AS profit,
        (revenue - profit) / trips AS cost_per_trip, profit / trips AS profit_per_trip,
        profit / sum(trip_hours) AS profit_per_hour, profit / nullif(revenue, 0) AS margin
    FROM (SELECT *, year(dateid) AS pickup_year FROM trips) JOIN rates USING (service, pickup_year)
    LEFT JOIN zone_lookup ON location_id = pulocationid
    GROUP BY service, pulocationid, zone_name, service_zone
)
SELECT own.*, own.profit_per_trip - rival.profit_per_trip AS edge_per_trip
FROM totals AS own
LEFT JOIN totals AS rival ON rival.pulocationid = own.pulocationid AND rival.service != own.service
