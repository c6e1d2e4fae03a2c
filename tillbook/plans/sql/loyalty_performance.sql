SELECT
    date_trunc('year', o.purchase_ts)::DATE AS period,
    c.loyalty_program,
    count(DISTINCT o.customer_id) AS buyers,
    count(DISTINCT o.id) AS order_count,
    sum(o.usd_price)::DOUBLE AS total_sales,
    round(100 * sum(o.usd_price) / count(o.usd_price)) / 100 AS aov
FROM store_orders o LEFT JOIN store_customers c ON c.id = o.customer_id
GROUP BY ALL
