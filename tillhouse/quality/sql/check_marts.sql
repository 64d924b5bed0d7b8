WITH declared(table_name, column_name, kinds, parent) AS (
    VALUES
        ('dim_customer', 'customer_id', 'unique not_null', NULL),
        ('dim_product', 'product_id', 'unique not_null', NULL),
        ('dim_calendar', 'calendar_day', 'unique not_null', NULL),
        ('fact_sales', 'line_id', 'unique not_null', NULL),
        ('fact_sales', 'customer_id', 'not_null relationship', 'dim_customer'),
        ('fact_sales', 'product_id', 'not_null relationship', 'dim_product'),
        ('fact_sales', 'order_day', 'not_null relationship', 'dim_calendar'),
        ('fact_sales', 'quantity', 'not_null', NULL),
        ('fact_sales', 'line_amount', 'not_null', NULL),
        ('fact_sales', 'order_time', 'not_null', NULL),
        ('fact_payments', 'payment_id', 'unique not_null', NULL),
        ('fact_payments', 'customer_id', 'not_null relationship', 'dim_customer'),
        ('fact_payments', 'amount', 'not_null', NULL),
        ('fact_payments', 'is_success', 'accepted_values', NULL),
        ('fact_payments', 'is_duplicate', 'accepted_values', NULL),
        ('fact_payments', 'is_first_success', 'accepted_values', NULL)
), all_rows AS (
    SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS id, to_json(t) AS doc FROM dim_customer t
    UNION ALL SELECT 'dim_product', CAST(product_id AS VARCHAR), to_json(t) FROM dim_product t
    UNION ALL SELECT 'dim_calendar', CAST(calendar_day AS VARCHAR), to_json(t) FROM dim_calendar t
    UNION ALL SELECT 'fact_sales', NULL, to_json(t) FROM fact_sales t
    UNION ALL SELECT 'fact_payments', NULL, to_json(t) FROM fact_payments t
), tested AS (
    SELECT * EXCLUDE (doc), doc IS NOT NULL AS is_row, json_extract_string(doc, column_name) AS cell
    FROM (SELECT *, unnest(split(kinds, ' ')) AS check_kind FROM declared)
    LEFT JOIN all_rows USING (table_name)
), parents AS (
    SELECT DISTINCT table_name AS parent, id AS cell, true AS is_found FROM all_rows
), counted AS (
    SELECT table_name, column_name, check_kind, CASE check_kind
        WHEN 'unique' THEN count(DISTINCT cell) FILTER (copies > 1)
        WHEN 'not_null' THEN count(*) FILTER (is_row AND cell IS NULL)
        WHEN 'accepted_values' THEN count(DISTINCT cell) FILTER (cell NOT IN ('0', '1'))
        WHEN 'relationship' THEN count(cell) - count(is_found)
    END AS violations
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, check_kind, cell) AS copies FROM tested)
    LEFT JOIN parents USING (parent, cell)
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'fact_payments', 'amount', 'reconciliation', CAST(outcome = 'error' AS BIGINT) FROM reconcile_revenue
)
SELECT *, if(violations = 0, 'pass', 'error') AS outcome FROM counted
