SELECT subject AS sale, c.object_value AS customer_iri, p.object_value AS product_iri
FROM import_graph c
JOIN import_graph p USING (subject)
WHERE c.predicate = 'kg:aPourClient' AND c.is_iri AND p.predicate = 'kg:aPourProduit' AND p.is_iri
