SELECT DISTINCT
    product_name,
    if(product_name = '27in"" 4k gaming monitor', '27in 4K gaming monitor', product_name)
        AS product_clean
FROM store_orders
