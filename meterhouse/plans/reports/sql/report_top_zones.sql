WITH totals AS (
    SELECT service, zone_role, location_id, count(*) AS trips, sum(total_amount) AS revenue
    FROM {{trips}} UNPIVOT (location_id FOR zone_role IN (pulocationid AS 'pickup', dolocationid AS 'dropoff'))
    GROUP BY ALL
)
SELECT service, zone_role, (row_number() OVER (in_role ORDER BY trips DESC, location_id))::INTEGER AS zone_rank,
    location_id, zone_name, trips, revenue, trips / sum(trips) OVER in_role AS trip_share,
    revenue / nullif(sum(revenue) OVER in_role, 0) AS revenue_share
FROM totals LEFT JOIN zone_lookup USING (location_id)
WINDOW in_role AS (PARTITION BY service, zone_role)
QUALIFY zone_rank <= 10
