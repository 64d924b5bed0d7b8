SELECT
    order_day, channel, count(*) AS line_rows,
    CAST(sum(quantity * unit_price) AS BIGINT) AS gross_revenue,
    CAST(sum(quantity * unit_price) FILTER (o.status NOT IN ('annulee', 'retournee')) AS BIGINT) AS governed_revenue,
    CAST(sum(quantity * (unit_price - unit_cost)) FILTER (o.status NOT IN ('annulee', 'retournee')) AS BIGINT)
        AS governed_margin
FROM clean_order_lines
JOIN clean_orders o USING (order_id)
JOIN clean_products USING (product_id)
GROUP BY 1, 2
