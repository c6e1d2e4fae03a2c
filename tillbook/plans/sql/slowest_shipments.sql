SELECT s.*, s.ship_ts - s.purchase_ts AS time_to_ship
FROM order_status s
WHERE year(s.purchase_ts) IN (2020, 2021)
