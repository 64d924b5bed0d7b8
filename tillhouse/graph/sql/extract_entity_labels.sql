SELECT
    r.class_iri[4:] AS entity_type,
    try_cast(regexp_extract(r.subject, '_([+-]?\d+)$', 1) AS BIGINT) AS entity_id,
    regexp_replace(l.class_iri, '^kg:', '') AS label
FROM graph_types r
JOIN graph_types l ON l.subject = r.subject AND l.class_iri <> r.class_iri
WHERE r.class_iri IN ('kg:Client', 'kg:Produit')
