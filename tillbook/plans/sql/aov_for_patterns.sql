SELECT round(100 * sum(usd_price) / count(usd_price)) / 100 AS average_apple
FROM store_orders
WHERE starts_with(product_name, 'Apple ') OR product_name = 'Macbook Air Laptop'
