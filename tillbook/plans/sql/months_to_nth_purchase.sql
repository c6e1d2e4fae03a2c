WITH histories AS (
    SELECT customer_id, list(purchase_ts ORDER BY purchase_ts NULLS FIRST) AS days
    FROM store_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    days[1] AS first_purchase_date,
    days[5] AS fifth_purchase_date,
    date_diff('month', days[1], days[5]) AS first_to_fifth_purchase_months
FROM histories
WHERE days[5] IS NOT NULL
