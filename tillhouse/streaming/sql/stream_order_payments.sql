SELECT
    o.order_id, $integer(p.payment_id) AS payment_id, o.feed_date AS order_feed_date, p.feed_date AS payment_feed_date,
    o.order_time, o.channel, $integer(p.amount) AS amount, lower(trim(p.payment_status, ' ')) AS payment_status
FROM delivered_orders o
JOIN payment_updates p ON $integer(p.order_id) = o.order_id
WHERE $integer(p.payment_id) IS NOT NULL AND abs(p.feed_date - o.feed_date) < 3
