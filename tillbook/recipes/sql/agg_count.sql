SELECT
    count(*) AS status_rows,
    count(ship_ts) AS shipped,
    count(delivery_ts) AS delivered,
    count(refund_ts) AS refunded
FROM order_status
