WITH RECURSIVE axioms AS (
    SELECT subject AS about, predicate AS kind, object_value AS target FROM import_graph WHERE is_iri
), belongs AS (
    SELECT subject AS iri, class_iri FROM graph_types
    UNION
    SELECT iri, target FROM belongs JOIN axioms ON about = class_iri AND kind = 'rdfs:subClassOf'
), ruled AS (
    SELECT * FROM import_graph JOIN axioms ON about = predicate
)
SELECT 'domain' AS problem, subject, predicate, object_value, target AS rule_class
FROM ruled
WHERE kind = 'rdfs:domain' AND NOT EXISTS (SELECT 1 FROM belongs WHERE iri = subject AND class_iri = target)
UNION
SELECT 'range', subject, predicate, object_value, target
FROM ruled
WHERE kind = 'rdfs:range' AND CASE
    WHEN starts_with(target, 'xsd:') THEN is_iri OR lang IS NOT NULL OR coalesce(datatype, 'xsd:string') <> target
    ELSE NOT is_iri OR NOT EXISTS (SELECT 1 FROM belongs WHERE iri = object_value AND class_iri = target)
END
UNION
SELECT 'bad_number', subject, predicate, object_value, datatype
FROM import_graph
WHERE datatype IN ('xsd:integer', 'xsd:decimal') AND NOT regexp_full_match(object_value, '[+-]?[0-9]+(\.[0-9]+)?')
UNION
SELECT 'disjoint', one.iri, 'rdf:type', least(about, target), greatest(about, target)
FROM axioms
JOIN belongs one ON one.class_iri = about
JOIN belongs other ON other.class_iri = target AND other.iri = one.iri
WHERE kind = 'owl:disjointWith'
