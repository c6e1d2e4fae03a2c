WITH spend AS (SELECT customer_id, sum(usd_price) AS sales FROM store_orders GROUP BY ALL),
big_spenders AS (SELECT customer_id FROM spend WHERE sales > 1000)
SELECT g.region, count(DISTINCT c.id) AS big_spenders
FROM big_spenders b
JOIN store_customers c ON c.id = b.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
GROUP BY ALL
