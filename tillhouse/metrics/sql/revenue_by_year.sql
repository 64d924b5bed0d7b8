SELECT
    year_number,
    CAST(sum(line_amount) AS BIGINT) AS governed_revenue,
    rank() OVER (ORDER BY sum(line_amount) DESC NULLS LAST) AS revenue_rank
FROM valid_sales
LEFT JOIN dim_calendar ON calendar_day = order_day
GROUP BY year_number
