SELECT 'top_product_excluding' AS report, count(*) AS row_count FROM (${top_product_excluding})
UNION ALL SELECT 'top_customers_per_region', count(*) FROM (${top_customers_per_region})
UNION ALL SELECT 'delivery_by_country', count(*) FROM (${delivery_by_country})
UNION ALL SELECT 'quarter_aov_by_region', count(*) FROM (${quarter_aov_by_region})
UNION ALL SELECT 'months_to_nth_purchase', count(*) FROM (${months_to_nth_purchase})
UNION ALL SELECT 'retention_rate', count(*) FROM (${retention_rate})
UNION ALL SELECT 'latest_order_of_repeat_buyers', count(*) FROM (${latest_order_of_repeat_buyers})
