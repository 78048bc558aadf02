WITH outcomes AS (
    SELECT service, source_file, unnest([
        {test: 'passengers', applies: true, low: passenger_count < 1, high: passenger_count > 8},
        {test: 'distance', applies: true, low: trip_distance < 0, high: trip_distance > 100},
        {test: 'fare', applies: true, low: fare_amount < 0, high: fare_amount > 5000},
        {test: 'tolls', applies: true, low: tolls_amount < 0, high: NULL},
        {test: 'cash_tip', applies: payment_type_id = 2, low: NULL, high: tip_amount > 0},
        {test: 'metered_distance', applies: ratecodeid = 1, low: trip_distance <= 0, high: trip_distance >= 100}
    ], recursive := true)
    FROM {{raw_trips}}
)
SELECT service, source_file, test, count(coalesce(low, high)) FILTER (applies) AS checked,
    count(*) FILTER (applies AND low) AS too_low, count(*) FILTER (applies AND high) AS too_high
FROM outcomes
GROUP BY service, source_file, test
