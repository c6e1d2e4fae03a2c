SELECT * FROM store_orders WHERE purchase_platform NOT LIKE 'web%'
