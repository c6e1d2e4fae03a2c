SELECT DISTINCT c.id AS customer_id, o.customer_id IS NOT NULL AS has_bought
FROM store_customers c LEFT JOIN store_orders o ON o.customer_id = c.id
WHERE c.id IS NOT NULL
