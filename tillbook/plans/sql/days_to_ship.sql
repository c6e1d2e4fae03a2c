SELECT s.*, s.ship_ts - s.purchase_ts AS days_to_ship
FROM order_status s
