SELECT purchase_platform, sum(usd_price)::DOUBLE / count(usd_price) AS mean_price
FROM store_orders
GROUP BY ALL
