SELECT
    o.customer_id,
    if(o.customer_id IN (SELECT $integer(r.customer_id) FROM raw_customers r), 'merged', 'unknown') AS cause,
    count(*) AS order_rows,
    min(order_day) AS first_order_day,
    max(order_day) AS last_order_day
FROM clean_orders o
ANTI JOIN clean_customers c ON c.customer_id = o.customer_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
