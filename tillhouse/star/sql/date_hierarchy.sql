WITH dated(source_column, d) AS (
    SELECT 'dim_calendar.calendar_day', calendar_day FROM dim_calendar
    UNION ALL SELECT 'dim_customer.signup_date', signup_date FROM dim_customer
    UNION ALL SELECT 'fact_sales.order_time', CAST(order_time AS DATE) FROM fact_sales
    UNION ALL SELECT 'customer_features.signup_date', signup_date FROM customer_features
    UNION ALL SELECT 'customer_features.last_order_day', last_order_day FROM customer_features
), spanned AS (
    SELECT
        source_column,
        unnest(generate_series(make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31), INTERVAL 1 DAY)) AS t
    FROM dated
    GROUP BY source_column
)
SELECT
    source_column, CAST(t AS DATE) AS calendar_day, year(t) AS year_number, quarter(t) AS quarter_number,
    'Qtr ' || quarter(t) AS quarter_name, month(t) AS month_number, monthname(t) AS month_name, day(t) AS day_of_month
FROM spanned
