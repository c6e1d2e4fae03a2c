WITH spans AS (
    SELECT g.country, s.delivery_ts - o.purchase_ts AS days
    FROM store_orders o
    LEFT JOIN order_status s ON s.order_id = o.id
    LEFT JOIN store_customers c ON c.id = o.customer_id
    LEFT JOIN geo_lookup g ON g.country = c.country_code
    WHERE s.refund_ts IS NULL
)
SELECT country, sum(days) / count(days) AS avg_delivery_days
FROM spans
GROUP BY ALL
