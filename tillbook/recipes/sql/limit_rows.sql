SELECT * FROM store_customers WHERE id IS NOT NULL ORDER BY ALL NULLS FIRST LIMIT 20
