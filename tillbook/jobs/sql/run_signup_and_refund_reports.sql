SELECT 'refund_date_range' AS report, count(*) AS row_count FROM (${refund_date_range})
UNION ALL SELECT 'product_catalog', count(*) FROM (${product_catalog})
UNION ALL SELECT 'aov_for_patterns', count(*) FROM (${aov_for_patterns})
UNION ALL SELECT 'aov_for_products', count(*) FROM (${aov_for_products})
UNION ALL SELECT 'loyalty_member_count', count(*) FROM (${loyalty_member_count})
UNION ALL SELECT 'signups_by_method', count(*) FROM (${signups_by_method})
UNION ALL SELECT 'slowest_shipments', count(*) FROM (${slowest_shipments})
UNION ALL SELECT 'loyalty_share', count(*) FROM (${loyalty_share})
UNION ALL SELECT 'platform_popularity', count(*) FROM (${platform_popularity})
UNION ALL SELECT 'signups_by_region', count(*) FROM (${signups_by_region})
UNION ALL SELECT 'avg_days_to_ship', count(*) FROM (${avg_days_to_ship})
UNION ALL SELECT 'acquisition_segment_count', count(*) FROM (${acquisition_segment_count})
UNION ALL SELECT 'refund_rate_by_brand', count(*) FROM (${refund_rate_by_brand})
UNION ALL SELECT 'refunds_by_product', count(*) FROM (${refunds_by_product})
UNION ALL SELECT 'nth_refund_customers', count(*) FROM (${nth_refund_customers})
UNION ALL SELECT 'nth_refund_customers_2020', count(*) FROM (
    SELECT c.id
    FROM order_status s
    JOIN store_orders o ON o.id = s.order_id
    JOIN store_customers c ON c.id = o.customer_id
    WHERE year(s.refund_ts) = 2020
    GROUP BY c.id
    HAVING count(*) >= 2
)
