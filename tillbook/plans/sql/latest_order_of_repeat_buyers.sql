SELECT customer_id, id, product_name, purchase_ts, row_number() OVER newest_first AS order_ranking
FROM store_orders
WHERE customer_id IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY customer_id
    ORDER BY purchase_ts DESC NULLS LAST, id NULLS FIRST, product_name NULLS FIRST
)
QUALIFY order_ranking = 1 AND count(id) OVER (PARTITION BY customer_id) >= 4
