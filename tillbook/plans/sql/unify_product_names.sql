WITH RECURSIVE links AS (
    SELECT product_id, product_name, count(*) AS uses
    FROM store_orders
    WHERE product_id <> '' AND product_name <> ''
    GROUP BY ALL
),
neighbours AS (
    SELECT DISTINCT a.product_id, b.product_id AS other
    FROM links a JOIN links b USING (product_name)
),
reach AS (
    SELECT product_id, other FROM neighbours
    UNION
    SELECT r.product_id, n.other FROM reach r JOIN neighbours n ON n.product_id = r.other
),
products AS (
    SELECT product_id, min(other) AS product_key, count(*) AS id_count FROM reach GROUP BY ALL
)
SELECT
    product_name,
    product_key,
    id_count,
    first_value(product_name) OVER (PARTITION BY product_key ORDER BY sum(uses) DESC, product_name)
        AS main_name
FROM links JOIN products USING (product_id)
GROUP BY product_name, product_key, id_count
