SELECT
    status, channel,
    CAST(sum(line_margin) AS BIGINT) AS total_margin,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(line_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    $metrics(in_scope)
FROM scoped_sales
GROUP BY status, channel
