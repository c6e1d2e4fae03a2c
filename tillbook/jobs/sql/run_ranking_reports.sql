SELECT 'refunds_by_month' AS report, count(*) AS row_count FROM (${refunds_by_month})
UNION ALL SELECT 'region_buyers_and_orders', count(*) FROM (${region_buyers_and_orders})
UNION ALL SELECT 'delivery_by_platform', count(*) FROM (${delivery_by_platform})
UNION ALL SELECT 'top_regions_by_sales', count(*) FROM (${top_regions_by_sales})
UNION ALL SELECT 'first_signup_by_channel', count(*) FROM (${first_signup_by_channel})
UNION ALL SELECT 'top_customers_per_platform', count(*) FROM (${top_customers_per_platform})
UNION ALL SELECT 'top_brand_in_region', count(*) FROM (${top_brand_in_region})
UNION ALL SELECT 'top_customers_by_aov', count(*) FROM (${top_customers_by_aov})
UNION ALL SELECT 'top_customer_products', count(*) FROM (${top_customer_products})
UNION ALL SELECT 'top_channels_per_platform', count(*) FROM (${top_channels_per_platform})
