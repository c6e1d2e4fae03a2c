WITH spans AS (
    SELECT order_id, year(min(purchase_ts)) AS year, min(delivery_ts) - min(purchase_ts) AS days
    FROM order_status
    GROUP BY order_id
),
delivered AS (
    SELECT DISTINCT s.*, g.region
    FROM spans s
    JOIN store_orders o ON o.id = s.order_id
    LEFT JOIN store_customers c ON c.id = o.customer_id
    LEFT JOIN geo_lookup g ON g.country = c.country_code
    WHERE s.days >= 0
),
sorted AS (
    SELECT region, year, count(*) AS deliveries, list(days ORDER BY days) AS days
    FROM delivered
    GROUP BY ALL
)
SELECT
    region,
    year,
    deliveries,
    days[(50 * deliveries + 99) // 100] AS p50_days,
    days[(90 * deliveries + 99) // 100] AS p90_days,
    days[(99 * deliveries + 99) // 100] AS p99_days
FROM sorted
