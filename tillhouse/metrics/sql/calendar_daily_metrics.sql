SELECT c.*, coalesce(governed_revenue, 0) AS governed_revenue, coalesce(governed_orders, 0) AS governed_orders
FROM dim_calendar c
LEFT JOIN (SELECT order_day, $metrics(in_scope) FROM scoped_sales GROUP BY 1) ON order_day = calendar_day
