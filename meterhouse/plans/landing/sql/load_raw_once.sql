SELECT service AS raw_table, source_file, if(source_file < service || '_tripdata_2024', 1, 2) AS load_run,
    count(*) AS records,
    min(epoch_us(pickup_datetime)) AS min_pickup_micros, max(epoch_us(pickup_datetime)) AS max_pickup_micros,
    sum(coalesce(passenger_count, 0))::BIGINT AS passengers, count(cbd_congestion_fee) AS with_cbd_fee
FROM {{raw_trips}}
GROUP BY ALL
