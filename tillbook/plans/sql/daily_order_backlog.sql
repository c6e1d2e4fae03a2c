WITH lives AS (
    SELECT
        min(purchase_ts) AS bought,
        ifnull(min(ship_ts), DATE 'infinity') AS shipped,
        least(min(delivery_ts), min(refund_ts), DATE 'infinity') AS closed
    FROM order_status
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING bought IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS report_date
    FROM lives
)
SELECT
    report_date,
    count(*) FILTER (shipped > report_date) AS awaiting_shipment,
    count(*) FILTER (shipped <= report_date) AS in_transit
FROM days LEFT JOIN lives ON bought <= report_date AND report_date < closed
GROUP BY report_date
