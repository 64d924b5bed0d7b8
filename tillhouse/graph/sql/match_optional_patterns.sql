WITH matches AS (
    SELECT subject AS customer_iri, CAST(NULL AS DOUBLE) AS days_inactive FROM graph_types WHERE class_iri = 'kg:ClientVIP'
    UNION ALL
    SELECT subject, number FROM graph_numbers WHERE predicate = 'kg:aJoursInactivite' AND number > 365
), names AS (
    SELECT subject AS customer_iri, object_value AS customer_name
    FROM import_graph
    WHERE predicate = 'kg:aNomClient' AND NOT is_iri
), star_sales AS (
    SELECT buyer.object_value AS customer_iri, buyer.subject AS sale_iri, bought.object_value AS product_iri
    FROM import_graph buyer
    JOIN import_graph bought USING (subject)
    JOIN graph_types star ON star.subject = bought.object_value AND star.class_iri = 'kg:ProduitStar'
    WHERE buyer.predicate = 'kg:aPourClient' AND buyer.is_iri AND bought.predicate = 'kg:aPourProduit' AND bought.is_iri
)
SELECT * FROM matches LEFT JOIN names USING (customer_iri) LEFT JOIN star_sales USING (customer_iri)
