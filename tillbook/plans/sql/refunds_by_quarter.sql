SELECT date_trunc('quarter', refund_ts)::DATE AS quarter, count(DISTINCT order_id) AS refunds
FROM order_status
WHERE year(refund_ts) = 2021
GROUP BY ALL
