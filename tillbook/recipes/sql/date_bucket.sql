SELECT DISTINCT
    purchase_ts,
    purchase_ts - dayofweek(purchase_ts)::INT AS week,
    date_trunc('month', purchase_ts)::DATE AS month,
    date_trunc('quarter', purchase_ts)::DATE AS quarter,
    date_trunc('year', purchase_ts)::DATE AS year
FROM store_orders
