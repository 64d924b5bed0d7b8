SELECT customer_iri, product_iri, count(DISTINCT sale) AS sale_count
FROM graph_purchases
WHERE customer_iri IN (SELECT subject FROM graph_types WHERE class_iri = 'kg:ClientVIP')
    AND product_iri IN (SELECT subject FROM graph_types WHERE class_iri = 'kg:ProduitMargeFaible')
GROUP BY 1, 2
