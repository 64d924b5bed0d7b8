WITH described(subject, statements) AS (
    SELECT 'kg:client_' || customer_id, [
        ['rdf:type', 'kg:Client', NULL],
        ['kg:aIdClient', CAST(customer_id AS VARCHAR), 'xsd:integer'],
        ['kg:aNomClient', full_name, 'xsd:string'],
        ['kg:aNbCommandes', CAST(order_count AS VARCHAR), 'xsd:integer'],
        ['kg:aCaTotal', revenue || '.0', 'xsd:decimal'],
        ['kg:aJoursInactivite', CAST(days_inactive AS VARCHAR), 'xsd:integer'],
        ['kg:aAncienneteJours', CAST(tenure_days AS VARCHAR), 'xsd:integer']
    ] FROM customer_features
    UNION ALL
    SELECT 'kg:produit_' || product_id, [
        ['rdf:type', 'kg:Produit', NULL],
        ['kg:aNomProduit', product_name, 'xsd:string'],
        ['kg:aQuantiteVendue', CAST(quantity_sold AS VARCHAR), 'xsd:integer'],
        ['kg:aCaProduit', revenue || '.0', 'xsd:decimal'],
        ['kg:aTauxMarge', printf('%.1f', margin_pct), 'xsd:decimal']
    ] FROM product_features
    UNION ALL
    SELECT 'kg:vente_' || line_id, [
        ['rdf:type', 'kg:Vente', NULL],
        ['kg:aPourClient', 'kg:client_' || customer_id, NULL],
        ['kg:aPourProduit', 'kg:produit_' || product_id, NULL],
        ['kg:aDateVente', CAST(order_day AS VARCHAR), 'xsd:date'],
        ['kg:aMontantVente', line_amount || '.0', 'xsd:decimal'],
        ['kg:aMargeVente', line_margin || '.0', 'xsd:decimal']
    ] FROM valid_sales
)
SELECT DISTINCT subject, said[1] AS predicate, said[2] AS object_value, said[3] AS datatype
FROM (SELECT subject, unnest(statements) AS said FROM described)
WHERE subject IS NOT NULL AND said[2] IS NOT NULL
