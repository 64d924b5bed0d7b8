SELECT
    customer_id, revenue, order_count, days_inactive, tenure_days,
    CASE
        WHEN customer_id = -1 THEN 'ClientNonIdentifie'
        WHEN revenue >= 500000 AND order_count >= 8 THEN 'ClientVIP'
        WHEN revenue >= 300000 AND days_inactive > 365 THEN 'ClientARisque'
        WHEN tenure_days <= 180 AND order_count <= 2 THEN 'NouveauClient'
        ELSE 'ClientStandard'
    END AS label
FROM customer_features
