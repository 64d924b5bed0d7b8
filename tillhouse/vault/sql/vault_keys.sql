SELECT hub_name AS table_name, hub_name || '_hk' AS column_name, hub_hk AS hk FROM vault_hubs
UNION ALL SELECT 'link_sale', 'link_sale_hk', link_sale_hk FROM link_sale
UNION ALL SELECT 'link_payment', 'link_payment_hk', link_payment_hk FROM link_payment
UNION ALL SELECT 'link_same_as', 'link_same_as_hk', link_same_as_hk FROM link_same_as
UNION ALL SELECT 'sat_customer', 'hub_customer_hk', hub_customer_hk FROM sat_customer
UNION ALL SELECT 'sat_product', 'hub_product_hk', hub_product_hk FROM sat_product
UNION ALL SELECT 'sat_sale', 'link_sale_hk', link_sale_hk FROM sat_sale
UNION ALL SELECT 'sat_payment', 'link_payment_hk', link_payment_hk FROM sat_payment
