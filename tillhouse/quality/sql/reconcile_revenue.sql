WITH totals AS (
    SELECT
        count(DISTINCT order_id) AS paid_orders,
        CAST(sum(amount) AS BIGINT) AS paid_total,
        (SELECT CAST(sum(line_amount) AS BIGINT) FROM paid_sales) AS sales_total
    FROM fact_payments
    WHERE is_first_success = 1
)
SELECT *, paid_total - sales_total AS difference, if(difference <> 0, 'error', 'pass') AS outcome FROM totals
