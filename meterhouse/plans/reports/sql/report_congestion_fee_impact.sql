WITH centre AS (
    SELECT location_id FROM zone_lookup WHERE service_zone = 'Yellow Zone'
), compared AS (
    SELECT *, year(dateid) = 2025 AS with_fee,
        if(pulocationid IN (FROM centre) OR dolocationid IN (FROM centre), 'centre', 'elsewhere') AS area
    FROM {{trips}}
    WHERE dateid BETWEEN '2024-01-03' AND '2024-02-27' OR dateid BETWEEN '2025-01-01' AND '2025-02-25'
), figures AS (
    SELECT service, area, count(*) FILTER (NOT with_fee) AS trips_before,
        sum(trip_distance) FILTER (NOT with_fee) / sum(trip_hours) FILTER (NOT with_fee) AS mph_before,
        avg(total_amount) FILTER (NOT with_fee) AS price_before, count(*) FILTER (with_fee) AS trips_after,
        sum(trip_distance) FILTER (with_fee) / sum(trip_hours) FILTER (with_fee) AS mph_after,
        avg(total_amount) FILTER (with_fee) AS price_after
    FROM compared
    GROUP BY ALL
), changes AS (
    SELECT *, trips_after / nullif(trips_before, 0) - 1 AS trips_change,
        mph_after / nullif(mph_before, 0) - 1 AS mph_change, price_after / nullif(price_before, 0) - 1 AS price_change
    FROM figures
)
SELECT own.*, own.trips_change - other.trips_change AS trips_effect, own.mph_change - other.mph_change AS mph_effect,
    own.price_change - other.price_change AS price_effect
FROM changes AS own
LEFT JOIN changes AS other ON own.service = other.service AND own.area = 'centre' AND other.area = 'elsewhere'
