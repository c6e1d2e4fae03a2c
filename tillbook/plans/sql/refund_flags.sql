SELECT s.*, (s.refund_ts IS NOT NULL)::BIGINT AS is_refund
FROM order_status s
