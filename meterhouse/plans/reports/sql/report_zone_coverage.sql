-- The day before the period and the day after it count as served, which closes the gaps at both ends.
WITH trips AS {{trips}},
served AS (
    SELECT pulocationid AS location_id, dateid FROM trips
    UNION
    SELECT location_id, unnest((SELECT [min(dateid) - 1, max(dateid) + 1] FROM trips)) FROM zone_lookup
), gaps AS (
    SELECT location_id, coalesce(max(gap), 0)::INTEGER AS longest_gap_days
    FROM (SELECT location_id, dateid - lag(dateid) OVER (PARTITION BY location_id ORDER BY dateid) - 1 AS gap
        FROM served)
    GROUP BY location_id
)
SELECT location_id, zone_name, service_zone, count(*) FILTER (service = 'yellow') AS yellow_pickups,
    count(*) FILTER (service = 'green') AS green_pickups, count(DISTINCT dateid) AS days_served, longest_gap_days
FROM zone_lookup JOIN gaps USING (location_id) LEFT JOIN trips ON pulocationid = location_id
GROUP BY ALL
