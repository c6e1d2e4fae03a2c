WITH bought AS (
    SELECT DISTINCT
        customer_id,
        if(product_name = '27in"" 4k gaming monitor', '27in 4K gaming monitor', product_name)
            AS name
    FROM store_orders
    WHERE customer_id IS NOT NULL AND product_name <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS buyers FROM bought)
SELECT
    a.name AS product_a,
    b.name AS product_b,
    count(*) AS shared_buyers,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM counted a JOIN counted b ON b.customer_id = a.customer_id AND a.name < b.name
GROUP BY a.name, b.name, a.buyers, b.buyers
HAVING count(*) >= 5
