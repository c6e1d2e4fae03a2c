SELECT * FROM order_status WHERE ship_ts IS NOT NULL AND delivery_ts IS NULL
