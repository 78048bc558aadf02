SELECT * EXCLUDE (source_file, service, trip_type_id) FROM {{staged_records}} WHERE service = 'yellow'
