WITH split AS (
    SELECT
        line_id,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda t: nullif(if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), t), '')
        ) AS f
    FROM order_export_lines
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){8}')
)
SELECT DISTINCT ON (id)
    try_cast(f[1] AS BIGINT) AS id,
    try_cast(f[2] AS BIGINT) AS customer_id,
    try_cast(left(f[3], 10) AS DATE) AS purchase_ts,
    f[4] AS product_id,
    f[5] AS product_name,
    f[6] AS currency,
    try_cast(f[7] AS DECIMAL(12, 2)) AS usd_price,
    f[8] AS purchase_platform,
    line_id
FROM split
WHERE regexp_full_match(f[1], '[0-9]{1,18}')
    AND (f[2] IS NULL OR regexp_full_match(f[2], '[0-9]{1,18}'))
    AND (f[3] IS NULL OR (
        regexp_full_match(f[3], '[0-9]{4}(-[0-9]{2}){2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
        AND year(purchase_ts) > 0
    ))
    AND (f[7] IS NULL OR regexp_full_match(f[7], '-?[0-9]{1,10}([.][0-9]{1,2})?'))
ORDER BY line_id DESC
