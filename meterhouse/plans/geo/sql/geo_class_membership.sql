-- Breadth first: a pair that has been reached is never replaced.
WITH RECURSIVE member(entity, class_entity, hops) USING KEY (entity, class_entity) AS (
    SELECT DISTINCT subj, obj, 0 FROM geo_triples WHERE pred = 'P31'
    UNION ALL
    SELECT DISTINCT member.entity, obj, member.hops + 1
    FROM member
    JOIN geo_triples ON subj = member.class_entity AND pred = 'P279'
    ANTI JOIN recurring.member AS reached ON reached.entity = member.entity AND reached.class_entity = obj
)
SELECT * FROM member
