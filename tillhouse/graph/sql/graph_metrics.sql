SELECT
    class_iri, predicate AS property_iri,
    count(DISTINCT subject) AS entity_count, count(*) AS value_count, sum(number) AS total
FROM graph_types
JOIN graph_numbers USING (subject)
GROUP BY 1, 2
