SELECT $integer(r.customer_id) AS customer_id, c.customer_id AS survivor_id
FROM raw_customers r
JOIN clean_customers c ON c.email = lower(trim(r.email, ' '))
