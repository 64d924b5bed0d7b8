SELECT $metrics(in_scope) FROM scoped_sales
