WITH routes(route, total) AS (
    SELECT 'metric', governed_revenue FROM governed_metrics
    UNION ALL SELECT 'customer_features', sum(revenue) FROM customer_features
    UNION ALL SELECT 'product_features', sum(revenue) FROM product_features
    UNION ALL
    SELECT 'graph', sum(try_cast(split_part(object_value, '.', 1) AS BIGINT))
    FROM export_graph
    WHERE predicate = 'kg:aMontantVente'
), gaps AS (
    SELECT route, CAST(coalesce(total, 0) AS BIGINT) AS revenue FROM routes
)
SELECT *, revenue - max(revenue) FILTER (route = 'metric') OVER () AS difference, difference = 0 AS agrees FROM gaps
