SELECT * EXCLUDE (source_file, service, airport_fee) FROM {{staged_records}} WHERE service = 'green'
