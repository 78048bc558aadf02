-- Each landed record with its service, and its payload as `object` if that is a JSON object.
SELECT record_id, source_file, split_part(source_file, '_', 1) AS service,
    if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS object
FROM landed_records
