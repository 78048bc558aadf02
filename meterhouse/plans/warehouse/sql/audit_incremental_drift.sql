SELECT vendorid, payment_type_id, pickup_datetime, dropoff_datetime, passenger_count, tip_amount,
    pulocationid, dolocationid, fare_per_mile, any_value(drift) AS drift, any_value(total_amount) AS total_amount
FROM (
    SELECT *, 'lost' AS drift FROM {{trips}}
    UNION ALL
    SELECT *, 'extra' FROM {{incrementally_loaded_trips}})
WHERE service = 'yellow'
GROUP BY ALL
HAVING count(*) = 1
