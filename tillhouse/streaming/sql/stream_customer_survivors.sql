SELECT c.email, c.customer_id AS survivor_id, c.signup_date, count(*) AS email_rows
FROM raw_customers r
JOIN clean_customers c ON c.email = lower(trim(r.email, ' '))
GROUP BY 1, 2, 3
