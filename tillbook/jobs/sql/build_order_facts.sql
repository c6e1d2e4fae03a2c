WITH o AS (SELECT DISTINCT ON (id) * FROM store_orders ORDER BY ALL DESC NULLS LAST),
s AS (SELECT DISTINCT ON (order_id) * FROM order_status ORDER BY ALL DESC NULLS LAST),
c AS (SELECT DISTINCT ON (id) * FROM store_customers ORDER BY ALL DESC NULLS LAST),
g AS (SELECT DISTINCT ON (country) * FROM geo_lookup ORDER BY ALL DESC NULLS LAST)
SELECT
    o.id,
    o.customer_id,
    o.purchase_ts,
    o.product_id,
    if(o.product_name = '27in"" 4k gaming monitor', '27in 4K gaming monitor', o.product_name)
        AS product_clean,
    CASE
        WHEN o.product_name ILIKE 'apple%' OR o.product_name ILIKE 'macbook air laptop' THEN 'Apple'
        WHEN o.product_name ILIKE '%thinkpad%' THEN 'ThinkPad'
        WHEN o.product_name ILIKE '%samsung%' THEN 'Samsung'
        WHEN o.product_name ILIKE '%bose%' THEN 'Bose'
        ELSE 'unknown'
    END AS brand,
    o.currency,
    o.usd_price,
    o.purchase_platform,
    c.loyalty_program,
    c.marketing_channel,
    c.country_code,
    g.region,
    s.ship_ts - o.purchase_ts AS days_to_ship,
    s.delivery_ts - o.purchase_ts AS days_to_deliver,
    (s.refund_ts IS NOT NULL)::BIGINT AS is_refund
FROM o
LEFT JOIN s ON s.order_id = o.id
LEFT JOIN c ON c.id = o.customer_id
LEFT JOIN g ON g.country = c.country_code
WHERE o.id IS NOT NULL
