SELECT entity_type, label, count(*) AS entity_count FROM extract_entity_labels GROUP BY 1, 2
