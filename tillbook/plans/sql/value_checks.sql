WITH counts AS (
    SELECT
        'store_orders' AS table_name,
        count(*) FILTER (usd_price = 0) AS zero_price,
        count(*) FILTER (usd_price < 0) AS negative_price,
        count(nullif(COLUMNS('product_.*|currency|.*platform') = '', false)) AS "empty_\0",
        count(nullif(regexp_matches(COLUMNS('product_.*|currency|.*platform'), '^ | $'), false))
            AS "padded_\0"
    FROM store_orders
    UNION ALL BY NAME
    SELECT
        'order_status' AS table_name,
        count(*) FILTER (ship_ts < purchase_ts) AS shipped_before_purchase,
        count(*) FILTER (delivery_ts < ship_ts) AS delivered_before_shipping,
        count(delivery_ts) FILTER (ship_ts IS NULL) AS delivered_without_shipping,
        count(*) FILTER (refund_ts < purchase_ts) AS refunded_before_purchase
    FROM order_status
    UNION ALL BY NAME
    SELECT
        'store_customers' AS table_name,
        count(nullif(COLUMNS('.*_(?:method|channel|code)') = '', false)) AS "empty_\0",
        count(nullif(regexp_matches(COLUMNS('.*_(?:method|channel|code)'), '^ | $'), false))
            AS "padded_\0"
    FROM store_customers
    UNION ALL BY NAME
    SELECT
        'geo_lookup' AS table_name,
        count(nullif(COLUMNS(*) = '', false)) AS "empty_\0",
        count(nullif(regexp_matches(COLUMNS(*), '^ | $'), false)) AS "padded_\0"
    FROM geo_lookup
)
SELECT table_name, check_name, n
FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
