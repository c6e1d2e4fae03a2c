SELECT
    g.region,
    count(DISTINCT o.id) AS orders,
    count(DISTINCT o.id) FILTER (s.refund_ts IS NOT NULL) AS refunded
FROM store_orders o
LEFT JOIN order_status s ON s.order_id = o.id
LEFT JOIN store_customers c ON c.id = o.customer_id
LEFT JOIN geo_lookup g ON g.country = c.country_code
GROUP BY ALL
