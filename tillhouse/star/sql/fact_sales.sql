SELECT
    line_id, order_id, coalesce(survivor_id, -1) AS customer_id, product_id, order_day, o.status, channel, quantity,
    quantity * unit_price AS line_amount,
    quantity * unit_cost AS line_cost,
    quantity * (unit_price - unit_cost) AS line_margin,
    order_time
FROM clean_order_lines
JOIN clean_orders o USING (order_id)
JOIN clean_products USING (product_id)
LEFT JOIN identity_crosswalk USING (customer_id)
