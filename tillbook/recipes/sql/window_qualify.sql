WITH days AS (
    SELECT purchase_ts, count(DISTINCT id) AS orders
    FROM store_orders
    WHERE purchase_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM days
WINDOW earlier AS (
    PARTITION BY year(purchase_ts) ORDER BY purchase_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY orders > ifnull(max(orders) OVER earlier, 0)
