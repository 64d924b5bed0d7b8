SELECT
    table_name, column_name, check_kind,
    if(check_kind IN ('unique', 'accepted_values'), count(DISTINCT bad_value), count(v.check_kind)) AS violations,
    CASE
        WHEN violations = 0 THEN 'pass'
        WHEN table_name = 'clean_orders' AND check_kind = 'relationship' THEN 'warn'
        ELSE 'error'
    END AS outcome
FROM cleaned_checks
LEFT JOIN check_violation_rows v USING (table_name, column_name, check_kind)
GROUP BY table_name, column_name, check_kind
