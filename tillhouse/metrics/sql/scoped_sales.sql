SELECT *, status NOT IN ('annulee', 'retournee') AS in_scope FROM fact_sales
