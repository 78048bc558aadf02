WITH per_zone AS (
    SELECT service, year(dateid)::INTEGER AS pickup_year, pulocationid, count(*) AS pickups,
        sum(total_amount) AS revenue
    FROM {{trips}}
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER busiest_first AS place, sum(pickups) OVER busiest_first AS so_far,
        sum(pickups) OVER (PARTITION BY service, pickup_year) AS overall
    FROM per_zone
    WINDOW busiest_first AS (PARTITION BY service, pickup_year ORDER BY pickups DESC, pulocationid)
)
SELECT service, pickup_year, sum(pickups)::BIGINT AS trips, count(*) AS zones,
    max(so_far / overall) FILTER (place <= 10) AS top_trip_share,
    sum(revenue) FILTER (place <= 10) / nullif(sum(revenue), 0) AS top_revenue_share,
    min(place) FILTER (so_far >= 0.5 * overall) AS zones_for_half,
    min(place) FILTER (so_far >= 0.8 * overall) AS zones_for_four_fifths,
    sum(pickups) * sum(pickups) / sum(pickups * pickups) AS effective_zones
FROM ranked
GROUP BY ALL
