SELECT purchase_platform, count(DISTINCT id) AS order_count
FROM store_orders
WHERE ends_with(product_name, 'Laptop') OR starts_with(product_name, 'Apple')
GROUP BY ALL
