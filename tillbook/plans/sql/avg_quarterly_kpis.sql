WITH quarters AS (
    SELECT
        count(DISTINCT o.id) AS orders,
        (100 * sum(o.usd_price))::BIGINT AS cents,
        round(100 * sum(o.usd_price) / count(o.usd_price))::BIGINT AS aov_cents
    FROM store_orders o
    JOIN store_customers c ON c.id = o.customer_id
    JOIN geo_lookup g ON g.country = c.country_code
    WHERE g.region = 'NA' AND contains(o.product_name, 'Macbook')
    GROUP BY year(o.purchase_ts), quarter(o.purchase_ts)
)
SELECT
    sum(orders) / count(orders) AS avg_orders,
    sum(cents) / 100 / count(cents) AS avg_sales,
    sum(aov_cents) / 100 / count(aov_cents) AS avg_aov
FROM quarters
