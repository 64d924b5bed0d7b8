SELECT subject AS customer_iri, n.object_value AS customer_name, r.number AS revenue
FROM graph_types
JOIN import_graph n USING (subject)
JOIN graph_numbers r USING (subject)
WHERE class_iri = 'kg:Client' AND n.predicate = 'kg:aNomClient' AND r.predicate = 'kg:aCaTotal' AND r.number >= 300000
    AND subject NOT IN (
        SELECT p.customer_iri
        FROM graph_purchases p
        JOIN graph_types t ON t.subject = p.product_iri AND t.class_iri = 'kg:ProduitStar'
    )
