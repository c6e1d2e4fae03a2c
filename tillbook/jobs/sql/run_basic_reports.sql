SELECT 'order_date_range' AS report, count(*) AS row_count FROM (${order_date_range})
UNION ALL SELECT 'aov_for_currency', count(*) FROM (${aov_for_currency})
UNION ALL SELECT 'customers_by_method', count(*) FROM (${customers_by_method})
UNION ALL SELECT 'products_by_currency_platform', count(*) FROM (${products_by_currency_platform})
UNION ALL SELECT 'countries_in_region', count(*) FROM (${countries_in_region})
UNION ALL SELECT 'orders_by_ship_month', count(*) FROM (${orders_by_ship_month})
UNION ALL SELECT 'aov_by_year', count(*) FROM (${aov_by_year})
UNION ALL SELECT 'refund_flags_preview', count(*) FROM (${refund_flags_preview})
UNION ALL SELECT 'brand_products', count(*) FROM (${brand_products})
UNION ALL SELECT 'days_to_ship', count(*) FROM (${days_to_ship})
UNION ALL SELECT 'refund_rate_by_brand', count(*) FROM (${refund_rate_by_brand})
UNION ALL SELECT 'refund_sequence', count(*) FROM (${refund_sequence})
UNION ALL SELECT 'nth_refund_customers', count(*) FROM (${nth_refund_customers})
