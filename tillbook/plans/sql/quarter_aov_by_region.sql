SELECT
    ifnull(g.region, 'NA') AS region,
    round(100 * sum(o.usd_price) / count(o.usd_price)) / 100 AS aov
FROM store_orders o
LEFT JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
WHERE month(o.purchase_ts) <= 3
GROUP BY ALL
