WITH exported AS (${load_order_export}),
final_orders AS (
    SELECT id, purchase_ts, usd_price FROM exported
    UNION ALL
    SELECT id, purchase_ts, usd_price FROM store_orders ANTI JOIN exported USING (id)
)
SELECT
    date_trunc('month', purchase_ts)::DATE AS period,
    count(DISTINCT id) AS order_count,
    sum(usd_price)::DOUBLE AS total_sales,
    round(100 * sum(usd_price) / count(usd_price)) / 100 AS aov
FROM final_orders
GROUP BY ALL
