SELECT o.*
FROM store_orders o
JOIN (SELECT DISTINCT id FROM store_customers WHERE loyalty_program = 1) m ON m.id = o.customer_id
