WITH used AS (
    SELECT unnest(['vendor', 'payment_type', 'rate_code', 'trip_type']) AS dimension,
        unnest([vendorid, payment_type_id, ratecodeid, trip_type_id]) AS code, service
    FROM {{trips}}
)
SELECT dimension, code, description, count(service) AS trips
FROM {{codes}} LEFT JOIN used USING (dimension, code)
GROUP BY ALL
