WITH buyers AS (
    SELECT DISTINCT customer_id, year(purchase_ts) AS year
    FROM store_orders
    WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
),
members AS (SELECT id, max(loyalty_program) AS loyalty_program FROM store_customers GROUP BY ALL)
SELECT
    base.year AS base_year,
    m.loyalty_program,
    count(*) AS buyers,
    count(later.year) AS retained,
    round(1000000 * count(later.year) / count(*)) / 10000 AS retention_rate
FROM buyers base
LEFT JOIN buyers later ON later.customer_id = base.customer_id AND later.year = base.year + 1
LEFT JOIN members m ON m.id = base.customer_id
WHERE base.year < (SELECT max(year) FROM buyers)
GROUP BY ALL
