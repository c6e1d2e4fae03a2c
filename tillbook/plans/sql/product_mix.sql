SELECT
    if(product_name = '27in"" 4k gaming monitor', '27in 4K gaming monitor', product_name)
        AS product_clean,
    count(DISTINCT id) AS order_count,
    sum(usd_price)::DOUBLE AS total_sales,
    round(1000000 * sum(usd_price) / nullif(100 * sum(sum(usd_price)) OVER (), 0)) / 10000
        AS sales_share
FROM store_orders
GROUP BY product_clean
