SELECT
    'fact_sales' AS table_name, count(*) AS row_count, count(DISTINCT line_id) AS distinct_keys,
    count(*) FILTER (customer_id = -1) AS unknown_customer_rows, CAST(sum(line_amount) AS BIGINT) AS total_amount
FROM fact_sales
UNION ALL
SELECT
    'fact_payments', count(*), count(DISTINCT payment_id), count(*) FILTER (customer_id = -1),
    CAST(sum(amount) AS BIGINT)
FROM fact_payments
UNION ALL
SELECT 'dim_customer', count(*), count(DISTINCT customer_id), count(*) FILTER (customer_id = -1), NULL FROM dim_customer
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL, NULL FROM dim_product
UNION ALL
SELECT 'dim_calendar', count(*), count(DISTINCT calendar_day), NULL, NULL FROM dim_calendar
UNION ALL
SELECT
    'customer_features', count(*), count(DISTINCT customer_id), count(*) FILTER (customer_id = -1),
    CAST(sum(revenue) AS BIGINT)
FROM customer_features
UNION ALL
SELECT 'product_features', count(*), count(DISTINCT product_id), NULL, CAST(sum(revenue) AS BIGINT)
FROM product_features
