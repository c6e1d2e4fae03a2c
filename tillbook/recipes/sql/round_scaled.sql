SELECT
    year(purchase_ts) AS year,
    round(1000000 * count(refund_ts) / count(*)) / 10000 AS refund_percent
FROM order_status
GROUP BY ALL
