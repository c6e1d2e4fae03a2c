WITH days AS (
    SELECT purchase_ts, count(DISTINCT id) AS orders, year(purchase_ts) AS year
    FROM store_orders
    WHERE purchase_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY orders DESC) AS place
FROM days
QUALIFY place <= 3
