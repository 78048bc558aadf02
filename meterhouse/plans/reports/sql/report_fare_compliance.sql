WITH checks AS (
    SELECT pickup_month, vendorid, unnest([
        {charge: 'extra', paid: extra, due: CASE
            WHEN hour(pickup_datetime) >= 20 OR hour(pickup_datetime) < 6 THEN 0.50
            WHEN hour(pickup_datetime) >= 16 AND isodow(dateid) <= 5 THEN 1.00
            ELSE 0 END},
        {charge: 'mta_tax', paid: mta_tax, due: 0.50},
        {charge: 'improvement_surcharge', paid: improvement_surcharge, due: 0.30},
        {charge: 'airport_fee', paid: airport_fee, due: if(pickup.service_zone = 'Airports', 1.25, 0)},
        {charge: 'congestion_surcharge', paid: congestion_surcharge,
            due: if(pickup.service_zone = 'Yellow Zone' OR dropoff.service_zone = 'Yellow Zone', 2.50, NULL)}
    ], recursive := true)
    FROM {{trips}}
    LEFT JOIN zone_lookup AS pickup ON pickup.location_id = pulocationid
    LEFT JOIN zone_lookup AS dropoff ON dropoff.location_id = dolocationid
    WHERE service = 'yellow'
)
SELECT pickup_month, vendorid, charge, count(*) AS checked,
    count(*) FILTER (due - coalesce(paid, 0) > 0.005) AS undercharged,
    count(*) FILTER (coalesce(paid, 0) - due > 0.005) AS overcharged
FROM checks
WHERE due IS NOT NULL
GROUP BY pickup_month, vendorid, charge
