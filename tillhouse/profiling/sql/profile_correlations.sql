WITH pairs AS (
    SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b
    FROM feed_columns a
    JOIN feed_columns b ON a.table_name = b.table_name AND a.column_name < b.column_name
    WHERE a.declared_type IN ('integer', 'price') AND b.declared_type IN ('integer', 'price')
), points AS (
    SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b, a.number AS x, b.number AS y
    FROM feed_cells a
    JOIN feed_cells b ON a.row_id = b.row_id AND a.column_name < b.column_name
    WHERE a.number IS NOT NULL AND b.number IS NOT NULL
), ranked AS (
    -- The rank from below minus the rank from above is linear in the mean rank.
    SELECT
        *,
        CAST(x AS HUGEINT) - min(x) OVER pair AS excess_x,
        CAST(y AS HUGEINT) - min(y) OVER pair AS excess_y,
        rank() OVER (pair ORDER BY x) - rank() OVER (pair ORDER BY x DESC) AS rank_x,
        rank() OVER (pair ORDER BY y) - rank() OVER (pair ORDER BY y DESC) AS rank_y
    FROM points
    WINDOW pair AS (PARTITION BY table_name, column_a, column_b)
)
SELECT
    table_name, column_a, column_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(excess_x, excess_y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM pairs
LEFT JOIN ranked USING (table_name, column_a, column_b)
GROUP BY 1, 2, 3
