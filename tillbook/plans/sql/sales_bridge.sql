WITH years AS (
    SELECT
        customer_id,
        year(purchase_ts) AS year,
        ifnull(sum(usd_price), 0) AS sales,
        min(year(purchase_ts)) OVER (PARTITION BY customer_id) AS first_year
    FROM store_orders
    WHERE customer_id IS NOT NULL AND purchase_ts <= DATE '2023-12-31'
    GROUP BY customer_id, year(purchase_ts)
),
moves AS (
    SELECT
        ifnull(now.year, prior.year + 1) AS year,
        CASE
            WHEN now.year IS NULL THEN 'lost'
            WHEN prior.year IS NOT NULL THEN 'retained'
            WHEN now.year = now.first_year THEN 'new'
            ELSE 'returning'
        END AS movement,
        ifnull(now.sales, 0) - ifnull(prior.sales, 0) AS change
    FROM years now
    FULL JOIN years prior ON prior.customer_id = now.customer_id AND prior.year + 1 = now.year
)
SELECT
    year,
    movement,
    count(*) AS buyers,
    sum(change)::DOUBLE AS sales_change,
    make_date(year, 12, 31) <= DATE '2023-12-31' AS year_is_complete
FROM moves
WHERE year <= 2023
GROUP BY ALL
