SELECT product_id, product_name, coalesce(category, 'Non catégorisé') AS category, unit_price, unit_cost, status
FROM clean_products
