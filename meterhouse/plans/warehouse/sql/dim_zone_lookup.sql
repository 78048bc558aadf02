SELECT location_id, zone_name, service_zone, borough_id
FROM (SELECT *, upper(trim(borough, ' ')) AS a FROM zone_lookup) AS zones
LEFT JOIN (SELECT *, upper(trim(borough, ' ')) AS b FROM boroughs) AS listed
    ON a = b
    OR list_bool_or([contains(a, word) AND contains(b, word) FOR word IN ['BRONX', 'STATEN', 'NEWARK']])
    OR least(length(zones.borough), length(listed.borough)) > 3
        AND (a LIKE format('%{}%', b) OR b LIKE format('%{}%', a))
