WITH written AS (
    SELECT DISTINCT
        $integer(customer_id) AS id, trim(first_name || ' ' || last_name, ' ') AS full_name,
        trim(country, ' ') AS country, trim(city, ' ') AS city, $time(signup_date) AS signup_time, feed_date
    FROM customer_exports
), seen AS (
    SELECT
        *,
        md5(concat_ws('-', $hashed(full_name), $hashed(country), $hashed(city), $hashed(signup_time))) AS hash_diff,
        dense_rank() OVER (PARTITION BY id ORDER BY feed_date) AS appearance
    FROM written
    WHERE id IS NOT NULL
)
SELECT md5($hashed(id)) AS hub_customer_hk, full_name, country, city, signup_time, hash_diff, feed_date AS load_day
FROM seen s
WHERE NOT EXISTS (
    SELECT 1 FROM seen p WHERE p.id = s.id AND p.hash_diff = s.hash_diff AND p.appearance = s.appearance - 1
)
