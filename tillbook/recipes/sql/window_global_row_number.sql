WITH days AS (
    SELECT purchase_ts, count(DISTINCT id) AS orders
    FROM store_orders
    WHERE purchase_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY orders DESC, purchase_ts) AS place
FROM days
QUALIFY place <= 10
