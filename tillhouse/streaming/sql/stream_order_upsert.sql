SELECT * FROM delivered_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = rank() OVER (PARTITION BY order_id ORDER BY feed_date DESC NULLS LAST)
