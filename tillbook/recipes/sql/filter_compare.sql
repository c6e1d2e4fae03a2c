SELECT * FROM store_orders WHERE usd_price > 1000
