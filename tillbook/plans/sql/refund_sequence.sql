SELECT c.id, row_number() OVER (PARTITION BY c.id) AS refund_count
FROM order_status s
JOIN store_orders o ON o.id = s.order_id
JOIN store_customers c ON c.id = o.customer_id
WHERE year(s.refund_ts) = 2020
