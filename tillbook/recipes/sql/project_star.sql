SELECT *, delivery_ts - ship_ts AS days_in_transit FROM order_status
