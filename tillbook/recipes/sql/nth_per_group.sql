SELECT customer_id, purchase_ts, id
FROM store_orders
WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL AND id IS NOT NULL
GROUP BY customer_id, purchase_ts, id
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchase_ts, id) = 2
