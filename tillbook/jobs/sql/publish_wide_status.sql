SELECT *, ship_ts - purchase_ts AS days_to_ship, (refund_ts IS NOT NULL)::BIGINT AS is_refund
FROM (FROM order_status UNION ALL BY NAME FROM status_updates)
