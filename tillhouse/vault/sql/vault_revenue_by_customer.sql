SELECT
    coalesce(m.survivor_id, h.business_key, -1) AS customer_id,
    count(DISTINCT h.business_key) AS source_ids,
    count(DISTINCT l.hub_order_hk) AS order_count,
    CAST(sum(s.line_amount) AS BIGINT) AS gross_revenue,
    CAST(sum(s.line_margin) AS BIGINT) AS gross_margin
FROM (SELECT DISTINCT * FROM link_sale WHERE line_id IS NOT NULL) l
JOIN (SELECT DISTINCT * FROM sat_sale) s USING (link_sale_hk)
LEFT JOIN (SELECT * FROM vault_hubs WHERE hub_name = 'hub_customer') h ON h.hub_hk = l.hub_customer_hk
LEFT JOIN (SELECT customer_id AS id, min(survivor_id) AS survivor_id FROM link_same_as GROUP BY 1) m
    ON m.id = h.business_key
GROUP BY 1
