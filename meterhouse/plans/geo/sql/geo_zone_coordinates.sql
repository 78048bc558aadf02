WITH RECURSIVE kinds(kind) AS (
    SELECT 'Q408804'
    UNION
    SELECT subj FROM geo_triples JOIN kinds ON obj = kind WHERE pred = 'P279'
), located AS (
    SELECT DISTINCT obj AS borough_entity, subj AS zone_entity
    FROM geo_triples
    WHERE pred = 'P131' AND obj IN (SELECT subj FROM geo_triples JOIN kinds ON obj = kind WHERE pred = 'P31')
)
SELECT borough_entity, zone_entity, point_text,
    coalesce((SELECT min(obj) FROM geo_triples WHERE subj = borough_entity AND pred = 'label' AND lang = 'en'),
        borough_entity) AS borough_label,
    label AS zone_label, lat, lon
FROM located JOIN {{entity_points}} ON entity = zone_entity
