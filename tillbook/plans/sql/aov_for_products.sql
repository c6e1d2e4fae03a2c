SELECT round(100 * sum(usd_price) / count(usd_price)) / 100 AS average_apple
FROM store_orders
WHERE product_name IN ('Apple Airpods Headphones', 'Apple iPhone', 'Macbook Air Laptop')
