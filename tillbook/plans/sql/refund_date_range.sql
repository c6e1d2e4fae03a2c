SELECT min(s.refund_ts) AS earliest_return, max(s.refund_ts) AS latest_return
FROM order_status s
WHERE s.order_id IN (SELECT id FROM store_orders WHERE usd_price < 50 AND currency = 'AUD')
