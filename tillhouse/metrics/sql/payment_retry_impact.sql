SELECT
    payment_method, channel,
    count(*) AS attempts,
    count(*) FILTER (payment_status = 'echoue') AS failed_attempts,
    count(*) FILTER (is_first_success = 1) AS first_successes,
    count(*) FILTER (is_duplicate = 1) AS duplicates,
    CAST(coalesce(sum(amount * is_first_success), 0) AS BIGINT) AS collected_amount,
    CAST(coalesce(sum(amount * is_duplicate), 0) AS BIGINT) AS duplicate_amount,
    duplicate_amount / nullif(collected_amount, 0) AS inflation_rate
FROM fact_payments
GROUP BY 1, 2
