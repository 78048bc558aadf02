SELECT * FROM {{entity_points}} WHERE entity IN ('Q18424', 'Q18435', 'Q18438', 'Q18442', 'Q18426')
