SELECT lower(product_name) AS name, count(DISTINCT product_name) AS spellings
FROM store_orders
GROUP BY ALL
