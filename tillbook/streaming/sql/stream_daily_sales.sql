WITH homes AS (
    SELECT c.id, max(g.region) AS region
    FROM store_customers c JOIN geo_lookup g ON g.country = c.country_code
    GROUP BY ALL
)
SELECT
    o.purchase_ts,
    h.region,
    count(DISTINCT o.id) AS order_count,
    sum(o.usd_price)::DOUBLE AS total_sales
FROM (SELECT DISTINCT * FROM store_orders) o LEFT JOIN homes h ON h.id = o.customer_id
GROUP BY ALL
