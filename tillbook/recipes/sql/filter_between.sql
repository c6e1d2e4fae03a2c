SELECT * FROM order_status WHERE delivery_ts BETWEEN DATE '2022-11-24' AND DATE '2022-12-24'
