SELECT customer_id, full_name, city, country, signup_date FROM clean_customers
UNION ALL
SELECT -1, 'Client inconnu', NULL, NULL, NULL
