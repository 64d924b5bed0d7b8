SELECT
    subject AS entity, regexp_replace(subject, '^kg:', '') AS local_name,
    row_number() OVER (ORDER BY subject) AS list_position, count(*) OVER () AS member_count
FROM graph_types
WHERE class_iri = 'kg:ClientVIP'
