SELECT
    table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell) AS value_rank,
    cell AS raw_value,
    count(*) AS frequency,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS value_share
FROM feed_cells
WHERE cell IS NOT NULL
GROUP BY table_name, column_name, cell
QUALIFY value_rank <= 10
