WITH ids AS (
    SELECT service, dateid, unnest([
        {column_name: 'pulocationid', id: pulocationid, known: pulocationid IN (SELECT location_id FROM zone_lookup)},
        {column_name: 'dolocationid', id: dolocationid, known: dolocationid IN (SELECT location_id FROM zone_lookup)},
        {column_name: 'vendorid', id: vendorid, known: vendorid IN (1, 2, 6, 7)},
        {column_name: 'ratecodeid', id: ratecodeid, known: ratecodeid IN (1, 2, 3, 4, 5, 6, 99)},
        {column_name: 'payment_type_id', id: payment_type_id, known: payment_type_id BETWEEN 0 AND 6},
        {column_name: 'trip_type_id', id: trip_type_id, known: trip_type_id IN (1, 2)}
    ], recursive := true)
    FROM {{trips}}
)
SELECT service, column_name, id AS orphan_id, count(*) AS trips, min(dateid) AS first_date, max(dateid) AS last_date
FROM ids
WHERE NOT known
GROUP BY ALL
