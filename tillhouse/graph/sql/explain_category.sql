SELECT
    l.subject AS class_iri, l.object_value AS display_name, c.object_value AS rule_text,
    (SELECT count(*) FROM graph_types t WHERE t.class_iri = l.subject) AS member_count
FROM import_graph l
JOIN import_graph c ON c.subject = l.subject
WHERE l.predicate = 'rdfs:label' AND c.predicate = 'rdfs:comment'
