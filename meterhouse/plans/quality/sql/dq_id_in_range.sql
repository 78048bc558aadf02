SELECT service, column_name, bad_id, pickup_datetime
FROM {{trips}} UNPIVOT (bad_id FOR column_name IN (pulocationid, dolocationid))
WHERE bad_id NOT BETWEEN (SELECT min(location_id) FROM zone_lookup) AND (SELECT max(location_id) FROM zone_lookup)
