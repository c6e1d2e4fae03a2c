SELECT
    date_trunc('quarter', o.purchase_ts)::DATE AS quarter,
    count(DISTINCT o.id) AS order_count,
    sum(o.usd_price)::DOUBLE AS total_sales,
    round(100 * sum(o.usd_price) / count(o.usd_price)) / 100 AS aov
FROM store_orders o
JOIN store_customers c ON c.id = o.customer_id
JOIN geo_lookup g ON g.country = c.country_code
WHERE g.region = 'NA' AND contains(o.product_name, 'Macbook')
GROUP BY ALL
