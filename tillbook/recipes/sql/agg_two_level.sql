WITH counts AS (
    SELECT count(DISTINCT id) AS orders
    FROM store_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT orders, count(*) AS buyers FROM counts GROUP BY ALL
