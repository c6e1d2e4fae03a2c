SELECT g.region, count(DISTINCT c.id) AS customer_count
FROM store_customers c LEFT JOIN geo_lookup g ON g.country = c.country_code
WHERE date_trunc('quarter', c.created_on) = DATE '2022-01-01'
GROUP BY ALL
