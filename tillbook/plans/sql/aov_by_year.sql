SELECT year(purchase_ts) AS year, round(100 * sum(usd_price) / count(usd_price)) / 100 AS aov
FROM store_orders
GROUP BY ALL
