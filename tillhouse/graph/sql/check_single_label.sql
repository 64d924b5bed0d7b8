SELECT
    r.subject AS entity, r.class_iri AS root_class, count(l.class_iri) AS label_count,
    coalesce(string_agg(l.class_iri, ',' ORDER BY l.class_iri), '') AS label_list
FROM graph_types r
LEFT JOIN graph_types l ON l.subject = r.subject AND l.class_iri <> r.class_iri AND prefix(l.class_iri, 'kg:')
WHERE r.class_iri IN ('kg:Client', 'kg:Produit')
GROUP BY 1, 2
HAVING label_count <> 1
