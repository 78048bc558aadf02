-- The trips, without ids, that a full refresh has and the incremental loads skipped.
SELECT refreshed.*
FROM {{trips}} AS refreshed
ANTI JOIN {{incrementally_loaded_trips}} AS loaded
    ON refreshed.service = loaded.service
    AND refreshed.vendorid IS NOT DISTINCT FROM loaded.vendorid
    AND refreshed.payment_type_id = loaded.payment_type_id
    AND refreshed.pickup_datetime = loaded.pickup_datetime
    AND refreshed.dropoff_datetime = loaded.dropoff_datetime
    AND refreshed.passenger_count = loaded.passenger_count
    AND refreshed.tip_amount IS NOT DISTINCT FROM loaded.tip_amount
    AND refreshed.pulocationid = loaded.pulocationid
    AND refreshed.dolocationid = loaded.dolocationid
    AND refreshed.fare_per_mile IS NOT DISTINCT FROM loaded.fare_per_mile
