SELECT date_trunc('month', refund_ts)::DATE AS month, count(DISTINCT order_id) AS refunds
FROM order_status
WHERE year(refund_ts) = 2021
GROUP BY ALL
