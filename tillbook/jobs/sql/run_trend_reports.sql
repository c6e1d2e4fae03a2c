SELECT 'avg_quarterly_kpis' AS report, count(*) AS row_count FROM (${avg_quarterly_kpis})
UNION ALL SELECT 'delivery_by_region', count(*) FROM (${delivery_by_region})
UNION ALL SELECT 'refunds_by_product', count(*) FROM (${refunds_by_product})
UNION ALL SELECT 'top_product_per_region', count(*) FROM (${top_product_per_region})
UNION ALL SELECT 'loyalty_by_channel', count(*) FROM (${loyalty_by_channel})
