WITH prefixes(prefix, brand) AS (
    VALUES ('Apple', 'Apple'), ('Macbook', 'Apple'), ('Samsung', 'Samsung'),
        ('ThinkPad', 'ThinkPad'), ('bose', 'Bose')
)
SELECT ifnull(p.brand, 'Unknown') AS brand, count(DISTINCT o.id) AS order_count
FROM store_orders o
JOIN store_customers c ON c.id = o.customer_id
JOIN geo_lookup g ON g.country = c.country_code
LEFT JOIN prefixes p ON starts_with(o.product_name, p.prefix)
WHERE g.region = 'APAC'
GROUP BY ALL
ORDER BY order_count DESC, brand
LIMIT 1
