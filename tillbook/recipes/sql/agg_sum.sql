SELECT currency, sum(usd_price)::DOUBLE AS total_sales FROM store_orders GROUP BY ALL
