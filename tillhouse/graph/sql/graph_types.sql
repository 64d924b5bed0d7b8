SELECT subject, object_value AS class_iri FROM import_graph WHERE predicate = 'rdf:type' AND is_iri
