WITH ranges AS (
    SELECT table_name, column_name, CAST(min_value AS HUGEINT) AS low, max_value - low AS width
    FROM profile_numeric
    WHERE value_count > 0
), bins AS (
    SELECT *, unnest(range(if(width = 0, 1, 50))) AS bin_number FROM ranges
), binned AS (
    SELECT column_name, if(width = 0, 0, least(50 * (number - low) // width, 49)) AS bin_number, number
    FROM feed_cells
    JOIN ranges USING (table_name, column_name)
    WHERE number IS NOT NULL
)
SELECT
    table_name, b.column_name, b.bin_number,
    low + b.bin_number * width / 50 AS bin_start,
    low + (b.bin_number + 1) * width / 50 AS bin_end,
    count(number) AS frequency
FROM bins b
LEFT JOIN binned v ON v.column_name = b.column_name AND v.bin_number = b.bin_number
GROUP BY 1, 2, 3, 4, 5
