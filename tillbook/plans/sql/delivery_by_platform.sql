WITH spans AS (
    SELECT o.purchase_platform, s.delivery_ts - o.purchase_ts AS days
    FROM store_orders o LEFT JOIN order_status s ON s.order_id = o.id
)
SELECT purchase_platform, round(10000 * sum(days) / count(days)) / 10000 AS avg_time_to_deliver
FROM spans
GROUP BY ALL
