-- The rows of one id differ only in their tenure, and one short tenure is enough to be new.
SELECT 'Client' AS entity_type, customer_id AS entity_id, arg_max(label, label = 'NouveauClient') AS label
FROM classify_customers
GROUP BY customer_id
UNION
SELECT 'Produit', product_id, label FROM classify_products WHERE product_id IS NOT NULL
