SELECT DISTINCT
    o.id,
    o.customer_id,
    o.product_name,
    o.usd_price,
    o.purchase_ts,
    s.refund_ts,
    s.refund_ts - o.purchase_ts AS days_to_refund
FROM store_orders o JOIN order_status s ON s.order_id = o.id
WHERE s.refund_ts IS NOT NULL
