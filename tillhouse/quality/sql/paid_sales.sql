SELECT * FROM fact_sales WHERE order_id IN (SELECT order_id FROM fact_payments WHERE is_first_success = 1)
