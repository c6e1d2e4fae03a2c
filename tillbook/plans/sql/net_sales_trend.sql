WITH periods AS (
    SELECT
        date_trunc('month', purchase_ts)::DATE AS period,
        ifnull(sum(usd_price), 0) AS gross,
        ifnull(sum(usd_price) FILTER (
            id IN (SELECT order_id FROM order_status WHERE refund_ts IS NOT NULL)
        ), 0) AS refunded
    FROM store_orders
    GROUP BY period
)
SELECT
    period,
    gross::DOUBLE AS gross_sales,
    refunded::DOUBLE AS refunded_sales,
    (gross - refunded)::DOUBLE AS net_sales,
    round(1000000 * refunded / nullif(100 * gross, 0)) / 10000 AS refunded_share
FROM periods
