SELECT o.product_name, count(DISTINCT o.id) AS order_count
FROM store_orders o
JOIN store_customers c ON c.id = o.customer_id
JOIN geo_lookup g ON g.country = c.country_code
WHERE g.region = 'NA' AND NOT contains(o.product_name, 'Samsung')
GROUP BY ALL
ORDER BY order_count DESC, o.product_name
LIMIT 1
