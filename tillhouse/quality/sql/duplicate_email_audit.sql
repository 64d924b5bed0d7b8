SELECT
    email, customer_id, last_name, first_name, country, signup_date,
    count(email) OVER (PARTITION BY email) AS email_rows,
    rank() OVER (PARTITION BY email ORDER BY signup_date NULLS FIRST) AS signup_rank
FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM raw_customers)
QUALIFY email_rows > 1
