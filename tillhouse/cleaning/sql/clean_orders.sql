SELECT
    $integer(r.order_id) AS order_id,
    $integer(r.customer_id) AS customer_id,
    $time(r.order_time) AS order_time,
    CAST($time(r.order_time) AS DATE) AS order_day,
    lower(trim(r.status, ' ')) AS status,
    lower(trim(r.channel, ' ')) AS channel,
    $missing(r.order_id) AS is_missing_order_id,
    $missing(r.customer_id) AS is_missing_customer_id,
    $missing(r.order_time) AS is_missing_order_time,
    $missing(r.status) AS is_missing_status,
    $missing(r.channel) AS is_missing_channel
FROM raw_orders r
