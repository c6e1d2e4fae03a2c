SELECT
    customer_id,
    row_number() OVER so_far AS purchase_number,
    id,
    purchase_ts,
    purchase_ts - lag(purchase_ts) OVER so_far AS days_since_previous,
    (sum(ifnull(max(usd_price), 0)) OVER so_far)::DOUBLE AS sales_to_date
FROM store_orders
WHERE id IS NOT NULL AND customer_id IS NOT NULL AND purchase_ts IS NOT NULL
GROUP BY customer_id, id, purchase_ts
WINDOW so_far AS (PARTITION BY customer_id ORDER BY purchase_ts, id)
