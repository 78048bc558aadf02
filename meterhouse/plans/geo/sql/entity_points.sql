-- Each entity with each of its distinct points, and its label.
WITH parsed AS (
    SELECT DISTINCT subj AS entity, obj AS point_text,
        regexp_extract(obj, '(?i)^point\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS position
    FROM geo_triples WHERE pred = 'P625'
)
SELECT entity, point_text,
    coalesce((SELECT min(obj) FROM geo_triples WHERE subj = entity AND pred = 'label' AND lang = 'en'),
        entity) AS label,
    try_cast(position.y AS DOUBLE) AS lat, try_cast(position.x AS DOUBLE) AS lon
FROM parsed
