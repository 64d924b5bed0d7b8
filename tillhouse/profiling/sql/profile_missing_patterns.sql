WITH patterns AS (
    SELECT table_name, coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (cell IS NULL), '') AS pattern
    FROM feed_cells
    GROUP BY table_name, row_id
)
SELECT table_name, pattern AS missing_columns, count(*) AS row_count FROM patterns GROUP BY 1, 2
