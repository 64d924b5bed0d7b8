WITH totals AS (
    SELECT product_id, sum(quantity) AS q, count(DISTINCT order_id) AS n, sum(line_amount) AS r, sum(line_margin) AS m
    FROM valid_sales
    GROUP BY product_id
)
SELECT
    product_id, product_name, category, status,
    CAST(coalesce(q, 0) AS BIGINT) AS quantity_sold,
    coalesce(n, 0) AS order_count,
    CAST(coalesce(r, 0) AS BIGINT) AS revenue,
    CAST(coalesce(m, 0) AS BIGINT) AS margin,
    CASE WHEN r > 0 AND m <> 0 THEN sign(m) * ((abs(m) * 10000 // r + 5) // 10) / 10 ELSE 0 END AS margin_pct
FROM dim_product
LEFT JOIN totals USING (product_id)
