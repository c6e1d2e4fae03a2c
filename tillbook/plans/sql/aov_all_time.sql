SELECT round(100 * sum(usd_price) / count(usd_price)) / 100 AS avg_usd_order
FROM store_orders
WHERE currency = 'USD'
