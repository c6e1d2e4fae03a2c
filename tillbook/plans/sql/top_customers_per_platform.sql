SELECT
    o.purchase_platform,
    o.customer_id,
    count(DISTINCT o.id) AS num_purchases,
    row_number() OVER best_first AS order_ranking
FROM store_orders o
GROUP BY o.purchase_platform, o.customer_id
WINDOW best_first AS (
    PARTITION BY o.purchase_platform ORDER BY num_purchases DESC, o.customer_id NULLS FIRST
)
QUALIFY order_ranking <= 3
