WITH refunded AS (
    SELECT o.customer_id, year(s.refund_ts) AS refund_year, o.id, min(s.refund_ts) AS day
    FROM order_status s JOIN store_orders o ON o.id = s.order_id
    WHERE s.refund_ts IS NOT NULL AND o.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id, refund_year, count(*) AS refunded_orders, list(day ORDER BY day)[2] AS reached_on
FROM refunded
GROUP BY customer_id, refund_year
HAVING count(*) >= 2
