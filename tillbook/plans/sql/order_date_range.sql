SELECT min(purchase_ts) AS earliest_purchase, max(purchase_ts) AS latest_purchase
FROM store_orders
WHERE currency = 'AUD' AND usd_price > 50
