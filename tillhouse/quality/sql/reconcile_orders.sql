WITH entries AS (
    SELECT order_id, amount AS paid, 0 AS sold FROM fact_payments WHERE is_first_success = 1
    UNION ALL SELECT order_id, 0, line_amount FROM paid_sales
)
SELECT
    order_id,
    CAST(coalesce(sum(paid), 0) AS BIGINT) AS paid_total,
    CAST(coalesce(sum(sold), 0) AS BIGINT) AS sales_total,
    paid_total - sales_total AS difference
FROM entries
GROUP BY order_id
HAVING difference <> 0
