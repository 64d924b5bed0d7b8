SELECT
    ['year', 'quarter', 'month', 'day'][depth] AS level_name,
    year(order_day) AS year_number,
    if(depth >= 2, quarter(order_day), NULL) AS quarter_number,
    if(depth >= 3, month(order_day), NULL) AS month_number,
    if(depth >= 4, day(order_day), NULL) AS day_of_month,
    $metrics(in_scope)
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM scoped_sales)
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, * FROM governed_metrics
