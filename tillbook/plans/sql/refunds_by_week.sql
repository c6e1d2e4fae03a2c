SELECT refund_ts - dayofweek(refund_ts)::INT AS week, count(DISTINCT order_id) AS refunds
FROM order_status
WHERE year(refund_ts) = 2021
GROUP BY ALL
