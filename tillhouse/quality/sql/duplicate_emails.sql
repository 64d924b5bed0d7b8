SELECT DISTINCT email, email_rows FROM duplicate_email_audit
