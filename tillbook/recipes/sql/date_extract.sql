SELECT id, year(created_on) AS year, quarter(created_on) AS quarter FROM store_customers
