SELECT
    date_trunc('month', purchase_ts)::DATE AS period,
    count(DISTINCT id) AS order_count,
    sum(usd_price)::DOUBLE AS total_sales,
    round(100 * sum(usd_price) / count(usd_price)) / 100 AS aov
FROM store_orders
GROUP BY ALL
