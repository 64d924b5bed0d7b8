SELECT
    table_name, column_name,
    count(row_id) - count(cell) AS missing_count,
    count(cell) AS value_count,
    count(DISTINCT cell) AS distinct_count,
    count($integer(cell)) AS integer_count,
    count($time(cell)) AS time_count,
    CASE WHEN integer_count > value_count / 2 THEN 'integer' WHEN time_count > value_count / 2 THEN 'time' ELSE 'text'
    END AS likely_type,
    min(length(cell)) AS min_length,
    max(length(cell)) AS max_length,
    avg(length(cell)) AS mean_length,
    distinct_count = 1 AS is_constant,
    distinct_count = value_count AND value_count > 0 AS is_unique
FROM feed_columns
LEFT JOIN feed_cells USING (table_name, column_name)
GROUP BY table_name, column_name
