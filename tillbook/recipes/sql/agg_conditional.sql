SELECT
    year(purchase_ts) AS year,
    count(*) FILTER (delivery_ts - purchase_ts > 10) AS late,
    late / count(*) AS late_rate
FROM order_status
GROUP BY year
