SELECT DISTINCT purchase_platform, currency FROM store_orders
