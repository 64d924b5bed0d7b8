WITH all_rows AS (
    SELECT 'raw_customers' AS table_name, to_json(t) AS doc FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_lines', to_json(t) FROM raw_order_lines t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t
), numbered AS (
    SELECT *, row_number() OVER by_content AS row_id, dense_rank() OVER by_content AS content_id
    FROM all_rows
    WINDOW by_content AS (ORDER BY table_name, CAST(doc AS VARCHAR))
)
SELECT
    table_name, column_name, declared_type, row_id, content_id,
    json_extract_string(doc, column_name) AS written,
    if($missing(written), NULL, written) AS cell,
    CASE declared_type WHEN 'integer' THEN $integer(written) WHEN 'price' THEN $price(written) END AS number
FROM numbered
JOIN feed_columns USING (table_name)
