SELECT id, product_name, usd_price
FROM store_orders
ORDER BY usd_price DESC NULLS LAST, id NULLS FIRST, product_name NULLS FIRST
LIMIT 10
