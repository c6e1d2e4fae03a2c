WITH spans AS (
    SELECT s.ship_ts - s.purchase_ts AS days
    FROM store_orders o JOIN order_status s ON s.order_id = o.id
    WHERE o.currency = 'EUR'
)
SELECT round(100 * sum(days) / count(days)) / 100 AS avg_days_to_ship
FROM spans
