SELECT id, coalesce(marketing_channel, 'unknown') AS channel FROM store_customers
