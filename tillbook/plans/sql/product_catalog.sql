SELECT product_name
FROM store_orders
GROUP BY ALL
