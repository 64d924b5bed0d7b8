SELECT country, category, year_number, is_weekend, $metrics(in_scope)
FROM scoped_sales
JOIN dim_customer USING (customer_id)
JOIN dim_product p USING (product_id)
LEFT JOIN dim_calendar ON calendar_day = order_day
WHERE p.status = 'actif'
GROUP BY 1, 2, 3, 4
