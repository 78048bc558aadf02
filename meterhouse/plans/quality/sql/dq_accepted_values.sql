WITH cells AS (
    SELECT service, unnest([
        {column_name: 'vendorid', value: vendorid::VARCHAR, accepted: vendorid IN (1, 2)},
        {column_name: 'ratecodeid', value: ratecodeid::VARCHAR, accepted: ratecodeid IN (1, 2, 3, 4, 5, 6, 99)},
        {column_name: 'payment_type_id', value: payment_type_id::VARCHAR, accepted: payment_type_id BETWEEN 1 AND 6},
        {column_name: 'store_and_fwd_flag', value: store_and_fwd_flag, accepted: store_and_fwd_flag IN ('Y', 'N')},
        {column_name: 'trip_type_id', value: trip_type_id::VARCHAR, accepted: trip_type_id IN (1, 2)}
    ], recursive := true)
    FROM {{trips}}
)
SELECT service, column_name, value AS bad_value, count(*) AS trips FROM cells WHERE NOT accepted GROUP BY ALL
