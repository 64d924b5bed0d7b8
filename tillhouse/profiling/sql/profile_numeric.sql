WITH centred AS (
    SELECT table_name, column_name, number, number - avg(number) OVER (PARTITION BY column_name) AS d
    FROM feed_columns
    LEFT JOIN feed_cells USING (table_name, column_name)
    WHERE column_name IN ('unit_price', 'unit_cost', 'quantity', 'amount')
)
SELECT
    table_name, column_name,
    count(number) AS value_count,
    count(*) FILTER (number = 0) AS zero_count,
    count(*) FILTER (number < 0) AS negative_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_dev,
    quantile_cont(number, 0.05) AS p05,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.50) AS p50,
    quantile_cont(number, 0.75) AS p75,
    quantile_cont(number, 0.95) AS p95,
    avg(pow(d, 3)) / nullif(pow(avg(d * d), 1.5), 0) AS skew,
    avg(pow(d, 4)) / nullif(pow(avg(d * d), 2), 0) - 3 AS excess_kurtosis
FROM centred
GROUP BY table_name, column_name
