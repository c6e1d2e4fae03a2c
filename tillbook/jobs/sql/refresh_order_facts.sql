WITH exported AS MATERIALIZED (${load_order_export}),
new_orders AS MATERIALIZED (
    SELECT * EXCLUDE (line_id) FROM exported
    UNION ALL
    SELECT * FROM store_orders ANTI JOIN exported USING (id)
),
new_status AS MATERIALIZED (${merge_status_updates}),
new_customers AS MATERIALIZED (
    SELECT * EXCLUDE (valid_from, valid_to) RENAME (customer_id AS id)
    FROM (${merge_customer_history})
    WHERE valid_to IS NULL
)
FROM (
    WITH store_orders AS (FROM new_orders),
    order_status AS (FROM new_status),
    store_customers AS (FROM new_customers)
    FROM (${build_order_facts})
)
