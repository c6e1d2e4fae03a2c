WITH lives AS (
    SELECT
        date_trunc('month', min(purchase_ts))::DATE AS month,
        DATE '2023-12-31' - min(purchase_ts) AS age,
        ifnull(min(refund_ts) - min(purchase_ts), 1000) AS wait
    FROM order_status
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    month,
    count(*) AS orders,
    round(10000 * count_if(age >= 14 AND wait <= 14) / nullif(count_if(age >= 14), 0)) / 10000
        AS refunded_within_14,
    round(10000 * count_if(age >= 30 AND wait <= 30) / nullif(count_if(age >= 30), 0)) / 10000
        AS refunded_within_30,
    round(10000 * count_if(age >= 90 AND wait <= 90) / nullif(count_if(age >= 90), 0)) / 10000
        AS refunded_within_90
FROM lives
WHERE age >= 0
GROUP BY month
