SELECT
    country,
    CAST(sum(line_amount) AS BIGINT) AS governed_revenue,
    rank() OVER (ORDER BY sum(line_amount) DESC NULLS LAST) AS revenue_rank
FROM valid_sales
JOIN dim_customer USING (customer_id)
GROUP BY country
