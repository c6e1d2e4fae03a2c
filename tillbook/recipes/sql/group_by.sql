SELECT year(purchase_ts) AS year, currency, count(*) AS order_rows FROM store_orders GROUP BY ALL
