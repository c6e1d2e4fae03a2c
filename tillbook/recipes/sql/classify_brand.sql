SELECT DISTINCT
    product_name,
    CASE
        WHEN regexp_matches(product_name, '^apple|^macbook air laptop$', 'i') THEN 'Apple'
        WHEN regexp_matches(product_name, 'thinkpad', 'i') THEN 'ThinkPad'
        WHEN regexp_matches(product_name, 'samsung', 'i') THEN 'Samsung'
        WHEN regexp_matches(product_name, 'bose', 'i') THEN 'Bose'
        ELSE 'unknown'
    END AS brand_any_case,
    CASE
        WHEN regexp_matches(product_name, '^(Apple|Macbook)') THEN 'Apple'
        WHEN regexp_matches(product_name, '^Samsung') THEN 'Samsung'
        WHEN regexp_matches(product_name, '^ThinkPad') THEN 'ThinkPad'
        WHEN regexp_matches(product_name, '^bose') THEN 'Bose'
        ELSE 'Unknown'
    END AS brand_by_prefix
FROM store_orders
