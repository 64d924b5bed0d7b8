SELECT
    $integer(r.customer_id) AS customer_id,
    lower(trim(r.email, ' ')) AS email,
    upper(trim(r.first_name, ' ')[1]) || lower(trim(r.first_name, ' ')[2:]) AS first_name,
    upper(trim(r.last_name, ' ')) AS last_name,
    upper(trim(r.first_name, ' ')[1]) || lower(trim(r.first_name, ' ')[2:]) || ' ' || upper(trim(r.last_name, ' '))
        AS full_name,
    lower(trim(r.city, ' ')) AS city,
    $country(r.country) AS country,
    CAST($time(r.signup_date) AS DATE) AS signup_date,
    nullif(trim(r.phone, ' '), '') AS phone,
    $missing(r.customer_id) AS is_missing_customer_id,
    $missing(r.email) AS is_missing_email,
    $missing(r.first_name) AS is_missing_first_name,
    $missing(r.last_name) AS is_missing_last_name,
    $missing(r.city) AS is_missing_city,
    $missing(r.country) AS is_missing_country,
    $missing(r.signup_date) AS is_missing_signup_date,
    $missing(r.phone) AS is_missing_phone
FROM raw_customers r
QUALIFY 1 = row_number() OVER (
    PARTITION BY lower(trim(r.email, ' '))
    ORDER BY CAST($time(r.signup_date) AS DATE) NULLS FIRST, $integer(r.customer_id) NULLS FIRST,
        r.customer_id NULLS FIRST, r.email NULLS FIRST, r.first_name NULLS FIRST, r.last_name NULLS FIRST,
        r.city NULLS FIRST, r.country NULLS FIRST, r.signup_date NULLS FIRST, r.phone NULLS FIRST
)
