WITH declared(table_name, names) AS (
    VALUES
        ('raw_customers', 'customer_id email first_name last_name city country signup_date phone'),
        ('raw_products', 'product_id product_name category unit_price unit_cost status'),
        ('raw_orders', 'order_id customer_id order_time status channel'),
        ('raw_order_lines', 'line_id order_id product_id quantity'),
        ('raw_payments', 'payment_id order_id amount payment_method payment_status')
)
SELECT table_name, column_name, CASE
    WHEN suffix(column_name, '_id') OR column_name IN ('quantity', 'amount') THEN 'integer'
    WHEN column_name IN ('unit_price', 'unit_cost') THEN 'price'
    WHEN column_name IN ('signup_date', 'order_time') THEN 'time'
    ELSE 'text'
END AS declared_type
FROM (SELECT table_name, unnest(split(names, ' ')) AS column_name FROM declared)
