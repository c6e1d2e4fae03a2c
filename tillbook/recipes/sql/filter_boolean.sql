SELECT *
FROM store_orders
WHERE year(purchase_ts) = 2022 AND (currency = 'EUR' OR purchase_platform = 'mobile app')
