SELECT order_id, refund_ts - delivery_ts AS days_kept FROM order_status
