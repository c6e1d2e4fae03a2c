WITH spend AS (
    SELECT
        ifnull(sum(usd_price), 0) AS sales,
        (rank() OVER (ORDER BY sales DESC) - 1) * 10 // count(*) OVER () + 1 AS spend_group
    FROM store_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    spend_group,
    count(*) AS buyers,
    sum(sales)::DOUBLE AS total_sales,
    round(1000000 * sum(sales) / nullif(100 * sum(sum(sales)) OVER (), 0)) / 10000 AS sales_share
FROM spend
GROUP BY spend_group
