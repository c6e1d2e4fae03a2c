WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM status_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT refund_ts - dayofweek(refund_ts)::INT AS week, count(*) AS refunds
FROM latest
WHERE refund_ts IS NOT NULL AND op <> 'delete'
GROUP BY ALL
