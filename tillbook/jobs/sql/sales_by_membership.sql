WITH exported AS (${load_order_export}), history AS (${merge_customer_history}),
joined AS (SELECT customer_id, min(joined_on) AS joined_on FROM loyalty_joins GROUP BY ALL)
SELECT
    date_trunc('month', o.purchase_ts)::DATE AS period,
    if(h.loyalty_program = 1 AND year(o.purchase_ts) < 2024 AND o.purchase_ts < j.joined_on,
        0, h.loyalty_program) AS loyalty_program,
    ifnull(h.loyalty_program, 0) = 1 AND year(o.purchase_ts) < 2024 AND j.joined_on IS NULL
        AS status_assumed,
    count(*) AS order_count,
    sum(o.usd_price)::DOUBLE AS total_sales,
    round(100 * sum(o.usd_price) / count(o.usd_price)) / 100 AS aov
FROM exported o
LEFT JOIN history h
    ON h.customer_id = o.customer_id
    AND ifnull(h.valid_from::DATE, DATE '-infinity') <= o.purchase_ts
    AND ifnull(h.valid_to::DATE, DATE 'infinity') > o.purchase_ts
LEFT JOIN joined j ON j.customer_id = o.customer_id
WHERE o.purchase_ts IS NOT NULL
GROUP BY ALL
