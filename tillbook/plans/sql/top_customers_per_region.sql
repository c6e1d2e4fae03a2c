SELECT
    g.region,
    c.id,
    sum(o.usd_price)::DOUBLE AS total_sales,
    dense_rank() OVER best_first AS customer_rank
FROM store_orders o
JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
WHERE regexp_matches(o.product_id, '^0|c$|a')
GROUP BY g.region, c.id
WINDOW best_first AS (PARTITION BY g.region ORDER BY total_sales DESC NULLS LAST)
QUALIFY customer_rank <= 2
