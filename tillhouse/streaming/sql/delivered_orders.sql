SELECT
    $integer(r.order_id) AS order_id, $integer(r.customer_id) AS customer_id, $time(r.order_time) AS order_time,
    CAST($time(r.order_time) AS DATE) AS order_day, lower(trim(r.status, ' ')) AS status,
    lower(trim(r.channel, ' ')) AS channel, r.feed_date
FROM (SELECT * FROM order_updates UNION ALL BY NAME SELECT * FROM raw_orders) r
