SELECT
    product_id, valid_from AS change_date,
    lag(unit_price) OVER timeline AS old_price, unit_price AS new_price,
    lag(unit_cost) OVER timeline AS old_cost, unit_cost AS new_cost,
    lag(status) OVER timeline AS old_status, status AS new_status
FROM snapshot_products
WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from)
QUALIFY row_number() OVER timeline > 1
