SELECT
    order_id,
    CASE
        WHEN refund_ts IS NOT NULL THEN 'refunded'
        WHEN delivery_ts IS NOT NULL THEN 'delivered'
        WHEN ship_ts IS NOT NULL THEN 'shipped'
        ELSE 'placed'
    END AS stage
FROM order_status
