WITH buyers AS (SELECT DISTINCT customer_id, year(purchase_ts) AS year FROM store_orders)
SELECT round(1000000 * count(later.year) / nullif(count(*), 0)) / 10000 AS retention_rate
FROM buyers base
LEFT JOIN buyers later ON later.customer_id = base.customer_id AND later.year = 2022
WHERE base.year = 2021
