WITH totals AS (
    SELECT pulocationid, sum(coalesce(tolls_amount, 0)::VARCHAR::DECIMAL(30, 2) * 100) AS cents,
        count(*) AS trips, count(*) FILTER (tolls_amount > 0) AS tolled_trips
    FROM {{trips}}
    GROUP BY pulocationid
)
SELECT (row_number() OVER (ORDER BY cents DESC, pulocationid))::INTEGER AS toll_rank, pulocationid, zone_name,
    try_cast(cents AS BIGINT) AS toll_cents, trips, tolled_trips
FROM totals LEFT JOIN zone_lookup ON location_id = pulocationid
QUALIFY toll_rank <= 10
