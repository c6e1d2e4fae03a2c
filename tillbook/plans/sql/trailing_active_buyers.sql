WITH visits AS (
    SELECT DISTINCT customer_id, purchase_ts
    FROM store_orders
    WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
),
days AS (
    SELECT
        unnest(generate_series(min(purchase_ts), max(purchase_ts), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM visits
)
SELECT
    report_date,
    count(DISTINCT customer_id) FILTER (purchase_ts > report_date - 30) AS active_30,
    count(DISTINCT customer_id) AS active_365
FROM days LEFT JOIN visits ON purchase_ts <= report_date AND purchase_ts > report_date - 365
GROUP BY report_date
