SELECT
    o.purchase_platform,
    c.marketing_channel,
    round(100 * sum(o.usd_price) / count(o.usd_price)) / 100 AS aov,
    row_number() OVER best_first AS ranking
FROM store_orders o LEFT JOIN store_customers c ON c.id = o.customer_id
GROUP BY o.purchase_platform, c.marketing_channel
WINDOW best_first AS (
    PARTITION BY o.purchase_platform ORDER BY aov DESC NULLS LAST, c.marketing_channel NULLS FIRST
)
QUALIFY ranking <= 2
