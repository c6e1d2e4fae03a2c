SELECT product_id, product_name
FROM store_orders
WHERE contains(product_name, 'Apple') OR product_name = 'Macbook Air Laptop'
GROUP BY ALL
