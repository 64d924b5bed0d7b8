WITH built AS (
    SELECT unnest([
        'hub_customer', 'hub_order', 'hub_product', 'link_sale', 'link_payment', 'link_same_as',
        'sat_customer', 'sat_product', 'sat_sale', 'sat_payment'
    ]) AS table_name
), broken AS (
    SELECT table_name, sum(violations) AS violations FROM check_vault GROUP BY table_name
)
SELECT
    table_name, count(hk) AS row_count, count(DISTINCT hk) AS distinct_keys, min(hk) AS min_key, max(hk) AS max_key,
    CAST(coalesce(max(violations), 0) AS BIGINT) AS broken_references
FROM built
LEFT JOIN vault_keys USING (table_name)
LEFT JOIN broken USING (table_name)
GROUP BY table_name
