SELECT subject, predicate, try_cast(object_value AS DOUBLE) AS number
FROM import_graph
WHERE datatype IN ('xsd:integer', 'xsd:decimal') AND regexp_full_match(object_value, '[+-]?\d+(\.\d+)?')
