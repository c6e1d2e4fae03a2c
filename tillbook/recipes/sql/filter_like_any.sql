SELECT * FROM store_orders WHERE product_name LIKE '%Phone' OR product_name LIKE '%Tablet%'
