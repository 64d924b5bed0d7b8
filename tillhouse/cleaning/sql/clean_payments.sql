WITH typed AS (
    SELECT
        *,
        $integer(payment_id) AS id,
        $integer(order_id) AS paid_order,
        $integer(amount) AS money,
        replace(lower(trim(payment_method, ' ')), ' ', '_') AS means,
        lower(trim(payment_status, ' ')) AS result,
        result IS NOT DISTINCT FROM 'reussi' AS succeeded
    FROM raw_payments
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY paid_order, succeeded
        ORDER BY id NULLS FIRST, money NULLS FIRST, means NULLS FIRST, payment_id NULLS FIRST,
            order_id NULLS FIRST, amount NULLS FIRST, payment_method NULLS FIRST, payment_status NULLS FIRST
    ) AS place
    FROM typed
)
SELECT
    id AS payment_id,
    paid_order AS order_id,
    money AS amount,
    means AS payment_method,
    result AS payment_status,
    CAST(succeeded AS BIGINT) AS is_success,
    CAST(succeeded AND place = 1 AS BIGINT) AS is_first_success,
    CAST(succeeded AND place > 1 AS BIGINT) AS is_duplicate,
    $missing(r.payment_id) AS is_missing_payment_id,
    $missing(r.order_id) AS is_missing_order_id,
    $missing(r.amount) AS is_missing_amount,
    $missing(r.payment_method) AS is_missing_payment_method,
    $missing(r.payment_status) AS is_missing_payment_status
FROM numbered r
WHERE id IS NOT NULL
