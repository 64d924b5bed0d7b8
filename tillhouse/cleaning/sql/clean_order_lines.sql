SELECT
    $integer(r.line_id) AS line_id,
    $integer(r.order_id) AS order_id,
    $integer(r.product_id) AS product_id,
    $integer(r.quantity) AS quantity,
    $missing(r.line_id) AS is_missing_line_id,
    $missing(r.order_id) AS is_missing_order_id,
    $missing(r.product_id) AS is_missing_product_id,
    $missing(r.quantity) AS is_missing_quantity
FROM raw_order_lines r
