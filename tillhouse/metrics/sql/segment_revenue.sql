WITH sides AS (
    SELECT 'Client' AS entity_type, customer_id AS entity_id, * FROM valid_sales
    UNION ALL SELECT 'Produit', product_id, * FROM valid_sales
)
SELECT
    entity_type, label,
    count(DISTINCT entity_id) AS entity_count,
    CAST(sum(line_amount) AS BIGINT) AS governed_revenue,
    CAST(sum(line_margin) AS BIGINT) AS governed_margin,
    count(DISTINCT order_id) AS governed_orders
FROM build_knowledge_graph
LEFT JOIN sides USING (entity_type, entity_id)
GROUP BY 1, 2
