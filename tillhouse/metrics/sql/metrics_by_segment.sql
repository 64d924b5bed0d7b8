SELECT c.label AS customer_label, p.label AS product_label, $metrics(in_scope)
FROM scoped_sales
LEFT JOIN build_knowledge_graph c ON c.entity_type = 'Client' AND c.entity_id = customer_id
LEFT JOIN build_knowledge_graph p ON p.entity_type = 'Produit' AND p.entity_id = product_id
GROUP BY 1, 2
