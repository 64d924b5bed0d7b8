SELECT grain, CAST(date_trunc(grain, order_day) AS DATE) AS period_start, $metrics(in_scope)
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM scoped_sales)
GROUP BY 1, 2
