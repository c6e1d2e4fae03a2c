SELECT product_id, min(purchase_ts) AS first_sold, max(purchase_ts) AS last_sold
FROM store_orders
GROUP BY ALL
