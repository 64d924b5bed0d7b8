SELECT
    $integer(r.product_id) AS product_id,
    trim(r.product_name, ' ') AS product_name,
    nullif(trim(r.category, ' '), '') AS category,
    $price(r.unit_price) AS unit_price,
    $price(r.unit_cost) AS unit_cost,
    lower(trim(r.status, ' ')) AS status,
    $missing(r.product_id) AS is_missing_product_id,
    $missing(r.product_name) AS is_missing_product_name,
    $missing(r.category) AS is_missing_category,
    $missing(r.unit_price) AS is_missing_unit_price,
    $missing(r.unit_cost) AS is_missing_unit_cost,
    $missing(r.status) AS is_missing_status
FROM raw_products r
