WITH candidates AS (
    SELECT upper(trim(obj, ' ')) AS name, entity, point_text, lat, lon
    FROM geo_triples JOIN {{entity_points}} ON entity = subj
    WHERE pred = 'label' AND lang = 'en' AND lat IS NOT NULL
)
SELECT location_id, zone_name, entity,
    coalesce(candidates.lat, centres.lat) AS lat, coalesce(candidates.lon, centres.lon) AS lon,
    CASE WHEN entity IS NOT NULL THEN 'graph' WHEN centres.lat IS NOT NULL THEN 'borough' ELSE 'none' END AS origin
FROM {{zone_boroughs}}
LEFT JOIN (SELECT * FROM boroughs WHERE lat IS NOT NULL AND lon IS NOT NULL) AS centres USING (borough_id)
LEFT JOIN candidates ON name = upper(trim(zone_name, ' '))
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY entity, point_text) = 1
