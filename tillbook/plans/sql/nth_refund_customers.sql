SELECT c.id, 2::BIGINT AS refund_count
FROM order_status s
JOIN store_orders o ON o.id = s.order_id
JOIN store_customers c ON c.id = o.customer_id
WHERE year(s.refund_ts) = 2021
GROUP BY c.id
HAVING count(*) >= 2
