SELECT subject AS entity, class_iri AS root_class, CASE
    WHEN class_iri = 'kg:Produit' THEN CASE
        WHEN max(number) FILTER (predicate = 'kg:aCaProduit') >= 15000000
            AND max(number) FILTER (predicate = 'kg:aTauxMarge') >= 45 THEN 'kg:ProduitStar'
        WHEN min(number) FILTER (predicate = 'kg:aTauxMarge') < 35 THEN 'kg:ProduitMargeFaible'
        ELSE 'kg:ProduitStandard'
    END
    WHEN count(*) FILTER (predicate = 'kg:aIdClient' AND number = -1) > 0 THEN 'kg:ClientNonIdentifie'
    WHEN max(number) FILTER (predicate = 'kg:aCaTotal') >= 500000
        AND max(number) FILTER (predicate = 'kg:aNbCommandes') >= 8 THEN 'kg:ClientVIP'
    WHEN max(number) FILTER (predicate = 'kg:aCaTotal') >= 300000
        AND max(number) FILTER (predicate = 'kg:aJoursInactivite') > 365 THEN 'kg:ClientARisque'
    WHEN min(number) FILTER (predicate = 'kg:aAncienneteJours') <= 180
        AND min(number) FILTER (predicate = 'kg:aNbCommandes') <= 2 THEN 'kg:NouveauClient'
    ELSE 'kg:ClientStandard'
END AS label
FROM graph_types
LEFT JOIN graph_numbers USING (subject)
WHERE class_iri IN ('kg:Client', 'kg:Produit')
GROUP BY subject, class_iri
