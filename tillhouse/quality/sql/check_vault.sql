WITH declared(table_name, column_name, severity) AS (
    VALUES
        ('link_sale', 'hub_customer_hk', 'warn'),
        ('link_sale', 'hub_product_hk', 'warn'),
        ('link_sale', 'hub_order_hk', 'error'),
        ('link_payment', 'hub_order_hk', 'error'),
        ('link_same_as', 'hub_customer_hk', 'error'),
        ('sat_customer', 'hub_customer_hk', 'error'),
        ('sat_product', 'hub_product_hk', 'error'),
        ('sat_sale', 'link_sale_hk', 'error'),
        ('sat_payment', 'link_payment_hk', 'error')
), pointers AS (
    SELECT * FROM vault_keys WHERE table_name LIKE 'sat%'
    UNION ALL SELECT 'link_sale', 'hub_customer_hk', hub_customer_hk FROM link_sale
    UNION ALL SELECT 'link_sale', 'hub_product_hk', hub_product_hk FROM link_sale
    UNION ALL SELECT 'link_sale', 'hub_order_hk', hub_order_hk FROM link_sale
    UNION ALL SELECT 'link_payment', 'hub_order_hk', hub_order_hk FROM link_payment
    UNION ALL SELECT 'link_same_as', 'hub_customer_hk', hub_customer_hk FROM link_same_as
), dangling AS (
    SELECT * FROM pointers p ANTI JOIN vault_keys k ON k.table_name || '_hk' = p.column_name AND k.hk = p.hk
)
SELECT
    table_name, column_name, 'relationship' AS check_kind, count(hk) AS violations,
    if(violations = 0, 'pass', severity) AS outcome
FROM declared
LEFT JOIN dangling USING (table_name, column_name)
GROUP BY table_name, column_name, severity
