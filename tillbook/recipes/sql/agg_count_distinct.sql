SELECT purchase_platform, count(DISTINCT customer_id) AS buyers, count(DISTINCT id) AS orders
FROM store_orders
GROUP BY ALL
