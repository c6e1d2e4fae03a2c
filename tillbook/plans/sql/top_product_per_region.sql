SELECT DISTINCT ON (g.region)
    g.region, o.product_name, count(DISTINCT o.id) AS total_orders, 1::BIGINT AS order_ranking
FROM store_orders o
LEFT JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
GROUP BY g.region, o.product_name
ORDER BY total_orders DESC, o.product_name NULLS FIRST
