WITH totals AS (
    SELECT
        customer_id,
        count(DISTINCT order_id) AS order_count,
        CAST(sum(line_amount) AS BIGINT) AS revenue,
        max(order_day) AS last_order_day,
        max(max(order_day)) OVER () AS anchor
    FROM valid_sales
    GROUP BY customer_id
)
SELECT
    customer_id, full_name, country, signup_date, order_count, revenue, last_order_day,
    anchor - last_order_day AS days_inactive,
    anchor - signup_date AS tenure_days
FROM dim_customer
JOIN totals USING (customer_id)
