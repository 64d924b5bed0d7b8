SELECT
    table_name, column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN $time(cell) IS NULL THEN 'unreadable'
        ELSE CASE WHEN cell LIKE '%/%' THEN 'd/M/yyyy' WHEN regexp_matches(cell, '^ *\d{4}') THEN 'yyyy-M-d'
            ELSE 'M-d-yyyy' END || ['', ' H:m', ' H:m:s'][len(split(cell, ':'))]
    END AS time_format,
    count(*) AS value_count,
    min($time(cell)) AS earliest,
    max($time(cell)) AS latest
FROM feed_cells
WHERE declared_type = 'time'
GROUP BY 1, 2, 3
