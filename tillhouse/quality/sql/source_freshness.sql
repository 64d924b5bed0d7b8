WITH sent AS (
    SELECT order_id, order_time, DATE '0001-01-01' AS sent_on FROM raw_orders
    UNION ALL SELECT order_id, order_time, feed_date FROM order_updates
), standing AS (
    SELECT feed_date, order_time
    FROM (SELECT DISTINCT feed_date FROM order_updates)
    JOIN sent ON sent_on <= feed_date
    QUALIFY $integer(order_id) IS NULL OR sent_on = max(sent_on) OVER (PARTITION BY feed_date, $integer(order_id))
)
SELECT
    feed_date,
    max($time(order_time)) FILTER (regexp_matches(order_time, '^ *(\d{4}-|\d+/).*:.*:')) AS newest_order,
    date_diff('second', newest_order, feed_date + INTERVAL 6 HOUR) AS age_seconds,
    CASE WHEN age_seconds <= 12 * 3600 THEN 'pass' WHEN age_seconds <= 24 * 3600 THEN 'warn' ELSE 'error' END AS outcome
FROM standing
GROUP BY feed_date
