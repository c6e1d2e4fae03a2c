WITH waits AS (
    SELECT c.id, c.created_on, c.marketing_channel, min(o.purchase_ts - c.created_on) AS wait
    FROM store_customers c
    LEFT JOIN store_orders o ON o.customer_id = c.id AND o.purchase_ts >= c.created_on
    WHERE c.id IS NOT NULL AND c.created_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    year(created_on) AS signup_year,
    marketing_channel,
    count(*) AS signups,
    count(wait) AS buyers,
    count(*) FILTER (wait <= 30) AS early_buyers,
    median(wait)::DOUBLE AS median_wait_days
FROM waits
GROUP BY ALL
