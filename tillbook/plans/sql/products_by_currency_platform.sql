SELECT product_name, purchase_platform
FROM store_orders
WHERE starts_with(purchase_platform, 'mobile') AND currency = 'AUD'
GROUP BY ALL
