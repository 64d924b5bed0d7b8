WITH tried AS (
    SELECT
        $integer(order_id) AS paid_order, $integer(payment_id) AS id, $integer(amount) AS money,
        lower(trim(payment_status, ' ')) = 'reussi' AS succeeded
    FROM raw_payments
), numbered AS (
    SELECT
        *,
        if(succeeded, row_number() OVER (PARTITION BY paid_order, succeeded ORDER BY id, money NULLS FIRST), 0) AS n
    FROM tried
    WHERE paid_order IS NOT NULL AND id IS NOT NULL
)
SELECT
    paid_order AS order_id, count(*) AS attempts,
    max(id) FILTER (n = 1) AS first_payment_id, max(money) FILTER (n = 1) AS first_amount,
    count(*) FILTER (n > 1) AS duplicates, CAST(coalesce(sum(money) FILTER (n > 1), 0) AS BIGINT) AS duplicate_amount
FROM numbered
GROUP BY paid_order
HAVING duplicates > 0
