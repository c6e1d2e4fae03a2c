SELECT g.region, count(DISTINCT c.id) AS customer_count, count(DISTINCT o.id) AS orders_count
FROM store_orders o
LEFT JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
GROUP BY ALL
