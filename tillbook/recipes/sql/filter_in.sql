SELECT * FROM store_customers WHERE marketing_channel IN ('affiliate', 'paid search')
