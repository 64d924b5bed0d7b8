SELECT
    table_name,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT column_name) AS column_count,
    count(row_id) - count(cell) AS missing_cells,
    count(DISTINCT row_id) FILTER (cell IS NULL) AS rows_with_missing,
    count(DISTINCT row_id) - count(DISTINCT content_id) AS duplicate_rows,
    missing_cells / nullif(count(row_id), 0) AS missing_share
FROM feed_columns
LEFT JOIN feed_cells USING (table_name, column_name)
GROUP BY table_name
