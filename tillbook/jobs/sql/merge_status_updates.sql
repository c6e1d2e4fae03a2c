WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM status_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT order_id, purchase_ts, ship_ts, delivery_ts, refund_ts FROM latest WHERE op <> 'delete'
UNION ALL
SELECT * FROM order_status ANTI JOIN latest USING (order_id)
