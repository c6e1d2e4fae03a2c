SELECT c.marketing_channel, min(c.created_on) AS earliest_created_on
FROM store_customers c
GROUP BY ALL
