WITH ids(hub_name, business_key) AS (
    SELECT 'hub_customer', $integer(customer_id) FROM raw_customers WHERE customer_id IS NOT NULL
    UNION SELECT 'hub_order', $integer(order_id) FROM raw_orders
    UNION SELECT 'hub_product', $integer(product_id) FROM raw_products
)
SELECT
    hub_name, md5($hashed(business_key)) AS hub_hk, business_key,
    TIMESTAMP '2026-01-03 06:00:00' AS load_date, 'csv_feeds' AS record_source
FROM ids
