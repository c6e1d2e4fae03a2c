SELECT order_id, date_diff('month', purchase_ts, refund_ts) AS months_to_refund FROM order_status
