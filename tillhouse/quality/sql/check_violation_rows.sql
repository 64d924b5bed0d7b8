WITH all_rows AS (
    SELECT 'clean_customers' AS table_name, customer_id AS row_id, to_json(t) AS doc FROM clean_customers t
    UNION ALL SELECT 'clean_products', product_id, to_json(t) FROM clean_products t
    UNION ALL SELECT 'clean_orders', order_id, to_json(t) FROM clean_orders t
    UNION ALL SELECT 'clean_order_lines', line_id, to_json(t) FROM clean_order_lines t
    UNION ALL SELECT 'clean_payments', payment_id, to_json(t) FROM clean_payments t
), tested AS (
    SELECT *, json_extract_string(doc, column_name) AS bad_value FROM all_rows JOIN cleaned_checks USING (table_name)
), parents AS (
    SELECT DISTINCT table_name AS parent, CAST(row_id AS VARCHAR) AS bad_value, true AS is_found FROM all_rows
)
SELECT table_name, column_name, check_kind, row_id, bad_value
FROM tested
LEFT JOIN parents USING (parent, bad_value)
QUALIFY CASE check_kind
    WHEN 'unique' THEN count(bad_value) OVER (PARTITION BY table_name, column_name, check_kind, bad_value) > 1
    WHEN 'not_null' THEN bad_value IS NULL
    WHEN 'accepted_values' THEN NOT list_contains(codes, bad_value)
    WHEN 'relationship' THEN bad_value IS NOT NULL AND is_found IS NULL
    WHEN 'non_negative' THEN bad_value LIKE '-%'
END
