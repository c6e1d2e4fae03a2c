SELECT customer_id, count(DISTINCT id) AS orders
FROM store_orders
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT id) >= 10
