SELECT
    product_id, revenue, margin_pct,
    CASE
        WHEN revenue >= 15000000 AND margin_pct >= 45 THEN 'ProduitStar'
        WHEN margin_pct < 35 THEN 'ProduitMargeFaible'
        ELSE 'ProduitStandard'
    END AS label
FROM product_features
