WITH periods AS (
    SELECT
        date_trunc('month', purchase_ts)::DATE AS period,
        count(DISTINCT id) AS orders,
        (100 * sum(usd_price))::BIGINT AS cents,
        round(100 * sum(usd_price) / count(usd_price))::BIGINT AS aov_cents
    FROM store_orders
    GROUP BY ALL
)
SELECT
    p.period,
    p.orders AS order_count,
    p.cents / 100 AS total_sales,
    p.aov_cents / 100 AS aov,
    round(10000 * (p.orders - b.orders) / nullif(b.orders, 0)) / 100 AS order_growth,
    round(10000 * (p.cents - b.cents) / nullif(b.cents, 0)) / 100 AS sales_growth,
    round(10000 * (p.aov_cents - b.aov_cents) / nullif(b.aov_cents, 0)) / 100 AS aov_growth
FROM periods p
LEFT JOIN periods b ON b.period + INTERVAL 1 MONTH = p.period
