SELECT
    if(o.product_name = '27in"" 4k gaming monitor', '27in 4K gaming monitor', o.product_name)
        AS product_clean,
    count(s.refund_ts) AS refunds,
    count(s.refund_ts) / count(*) AS refund_rate,
    rank() OVER (ORDER BY count(s.refund_ts) DESC) AS refund_rank
FROM store_orders o LEFT JOIN order_status s ON s.order_id = o.id
GROUP BY product_clean
