SELECT g.region, sum(o.usd_price)::DOUBLE AS macbook_sales
FROM store_orders o
LEFT JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
WHERE year(o.purchase_ts) = 2020 AND contains(o.product_name, 'Macbook')
GROUP BY ALL
ORDER BY macbook_sales DESC NULLS LAST, g.region NULLS FIRST
LIMIT 2
