WITH counts AS (
    SELECT
        'store_orders' AS table_name,
        count(*) AS rows,
        count(*) - count(DISTINCT t) AS repeated_rows,
        (SELECT count(id)
         FROM (SELECT id FROM store_orders GROUP BY ALL HAVING count(*) > 1)
        ) AS duplicate_keys,
        (SELECT count(customer_id)
         FROM store_orders ANTI JOIN store_customers p ON p.id = customer_id) AS orphan_keys,
        count(*) - count(COLUMNS(*)) AS "null_\0"
    FROM store_orders t
    UNION ALL BY NAME
    SELECT
        'order_status' AS table_name,
        count(*) AS rows,
        count(*) - count(DISTINCT t) AS repeated_rows,
        (SELECT count(order_id)
         FROM (SELECT order_id FROM order_status GROUP BY ALL HAVING count(*) > 1)
        ) AS duplicate_keys,
        (SELECT count(order_id)
         FROM order_status ANTI JOIN store_orders p ON p.id = order_id) AS orphan_keys,
        count(*) - count(COLUMNS(*)) AS "null_\0"
    FROM order_status t
    UNION ALL BY NAME
    SELECT
        'store_customers' AS table_name,
        count(*) AS rows,
        count(*) - count(DISTINCT t) AS repeated_rows,
        (SELECT count(id)
         FROM (SELECT id FROM store_customers GROUP BY ALL HAVING count(*) > 1)
        ) AS duplicate_keys,
        (SELECT count(country_code)
         FROM store_customers ANTI JOIN geo_lookup p ON p.country = country_code) AS orphan_keys,
        count(*) - count(COLUMNS(*)) AS "null_\0"
    FROM store_customers t
    UNION ALL BY NAME
    SELECT
        'geo_lookup' AS table_name,
        count(*) AS rows,
        count(*) - count(DISTINCT t) AS repeated_rows,
        (SELECT count(country)
         FROM (SELECT country FROM geo_lookup GROUP BY ALL HAVING count(*) > 1)
        ) AS duplicate_keys,
        count(*) - count(COLUMNS(*)) AS "null_\0"
    FROM geo_lookup t
)
SELECT table_name, check_name, n
FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
