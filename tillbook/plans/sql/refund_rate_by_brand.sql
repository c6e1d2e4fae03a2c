WITH pairs AS (
    SELECT lower(o.product_name) AS name, s.refund_ts
    FROM store_orders o LEFT JOIN order_status s ON s.order_id = o.id
)
SELECT
    CASE
        WHEN starts_with(name, 'apple') OR name = 'macbook air laptop' THEN 'Apple'
        WHEN contains(name, 'thinkpad') THEN 'ThinkPad'
        WHEN contains(name, 'samsung') THEN 'Samsung'
        WHEN contains(name, 'bose') THEN 'Bose'
        ELSE 'unknown'
    END AS brand,
    round(1000 * count(refund_ts) / count(*)) / 1000 AS refund_rate
FROM pairs
GROUP BY ALL
