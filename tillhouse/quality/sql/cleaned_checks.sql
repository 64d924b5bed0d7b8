WITH declared(table_name, column_name, kinds, accepted, parent) AS (
    VALUES
        ('clean_customers', 'customer_id', 'unique not_null', NULL, NULL),
        ('clean_customers', 'email', 'unique not_null', NULL, NULL),
        ('clean_customers', 'signup_date', 'not_null', NULL, NULL),
        ('clean_products', 'product_id', 'unique not_null', NULL, NULL),
        ('clean_products', 'unit_price', 'not_null', NULL, NULL),
        ('clean_products', 'unit_cost', 'not_null', NULL, NULL),
        ('clean_products', 'status', 'accepted_values', 'actif inactif', NULL),
        ('clean_orders', 'order_id', 'unique not_null', NULL, NULL),
        ('clean_orders', 'customer_id', 'not_null relationship', NULL, 'clean_customers'),
        ('clean_orders', 'order_time', 'not_null', NULL, NULL),
        ('clean_orders', 'status', 'not_null accepted_values',
            'en_preparation expediee livree annulee retournee', NULL),
        ('clean_orders', 'channel', 'not_null', NULL, NULL),
        ('clean_order_lines', 'line_id', 'unique not_null', NULL, NULL),
        ('clean_order_lines', 'order_id', 'not_null relationship', NULL, 'clean_orders'),
        ('clean_order_lines', 'product_id', 'not_null relationship', NULL, 'clean_products'),
        ('clean_order_lines', 'quantity', 'not_null', NULL, NULL),
        ('clean_payments', 'payment_id', 'unique not_null', NULL, NULL),
        ('clean_payments', 'order_id', 'not_null relationship', NULL, 'clean_orders'),
        ('clean_payments', 'amount', 'not_null non_negative', NULL, NULL),
        ('clean_payments', 'payment_method', 'not_null accepted_values',
            'mobile_money carte_bancaire paiement_livraison', NULL),
        ('clean_payments', 'payment_status', 'not_null accepted_values', 'reussi echoue', NULL),
        ('clean_payments', 'is_success', 'accepted_values', '0 1', NULL),
        ('clean_payments', 'is_duplicate', 'accepted_values', '0 1', NULL)
)
SELECT table_name, column_name, unnest(split(kinds, ' ')) AS check_kind, split(accepted, ' ') AS codes, parent
FROM declared
