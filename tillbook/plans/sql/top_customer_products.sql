WITH best AS (
    SELECT
        o.customer_id,
        100 * sum(o.usd_price) / (100 * count(o.usd_price)) AS aov,
        row_number() OVER (ORDER BY aov DESC NULLS LAST, o.customer_id) AS customer_ranking
    FROM store_orders o SEMI JOIN store_customers c ON c.id = o.customer_id
    WHERE contains(o.product_name, 'Apple') OR contains(o.product_name, 'Macbook')
    GROUP BY o.customer_id
    QUALIFY customer_ranking <= 5
)
SELECT best.*, o.product_name
FROM best JOIN store_orders o USING (customer_id)
