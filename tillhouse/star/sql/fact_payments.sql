SELECT
    payment_id, order_id, coalesce(survivor_id, -1) AS customer_id, order_day, channel, payment_method,
    payment_status, is_success, is_duplicate, is_first_success, amount, order_time
FROM clean_payments
JOIN clean_orders USING (order_id)
LEFT JOIN identity_crosswalk USING (customer_id)
