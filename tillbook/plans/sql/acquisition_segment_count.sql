WITH segments(marketing_channel, account_creation_method) AS (
    VALUES ('email', 'mobile'), ('affiliate', 'desktop')
)
SELECT count(DISTINCT c.id) AS customer_count
FROM store_customers c JOIN segments USING (marketing_channel, account_creation_method)
