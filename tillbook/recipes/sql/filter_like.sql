SELECT * FROM store_orders WHERE product_name LIKE '%Laptop'
