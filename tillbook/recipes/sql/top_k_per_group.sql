WITH variants AS (
    SELECT year(purchase_ts) AS year, product_id, count(DISTINCT id) AS orders
    FROM store_orders
    GROUP BY ALL
)
SELECT
    *, row_number() OVER (PARTITION BY year ORDER BY orders DESC, product_id NULLS FIRST) AS place
FROM variants
QUALIFY place <= 3
