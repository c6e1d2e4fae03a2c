WITH spans AS (
    SELECT g.region, s.delivery_ts - s.purchase_ts AS days
    FROM store_orders o
    JOIN order_status s ON s.order_id = o.id
    LEFT JOIN store_customers c ON c.id = o.customer_id
    LEFT JOIN geo_lookup g ON g.country = c.country_code
    WHERE (o.purchase_platform = 'website' AND year(o.purchase_ts) = 2022)
        OR o.purchase_platform = 'mobile app'
)
SELECT region, sum(days) / count(days) AS time_to_deliver
FROM spans
GROUP BY ALL
