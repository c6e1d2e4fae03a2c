SELECT purchase_platform, count(DISTINCT id) AS confirmed_orders
FROM store_orders
JOIN (SELECT order_id AS id, purchase_ts FROM order_status) USING (id, purchase_ts)
GROUP BY ALL
