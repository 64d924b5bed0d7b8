SELECT * FROM fact_sales WHERE status NOT IN ('annulee', 'retournee')
