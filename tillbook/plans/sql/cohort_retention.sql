WITH purchases AS (
    SELECT
        customer_id,
        purchase_ts,
        date_trunc('month', min(purchase_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM store_orders
    WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_ts) AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    round(1000000 * count(DISTINCT customer_id) / cohort_size) / 10000 AS retention_rate
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
