SELECT date_trunc('month', ship_ts)::DATE AS month, count(DISTINCT order_id) AS order_count
FROM order_status
GROUP BY ALL
