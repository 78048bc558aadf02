WITH gates AS (
    SELECT service, raw_rows, unnest(range(1, 15))::INTEGER AS gate_no,
        unnest(['times_present', 'zones_present', 'trip_type_present', 'from_2021', 'non_negative', 'passengers',
            'time_order', 'not_future', 'max_distance', 'duration', 'speed', 'fare_per_mile', 'total_matches',
            'unique_key']) AS gate
    FROM (
        SELECT 'yellow' AS service, count(*) AS raw_rows FROM yellow_trips
        UNION ALL
        SELECT 'green', count(*) FROM green_trips)
), charged AS (
    SELECT service, gate_no, gate, count(source_file) AS rejected,
        (raw_rows - sum(count(source_file)) OVER (PARTITION BY service ORDER BY gate_no))::BIGINT AS rows_out
    FROM gates LEFT JOIN {{dq_rejected_trips}} USING (service, gate)
    GROUP BY service, raw_rows, gate_no, gate
)
SELECT service, gate_no, gate, rows_out + rejected AS rows_in, rejected, rows_out FROM charged
