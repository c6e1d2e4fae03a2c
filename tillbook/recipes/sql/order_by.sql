SELECT * FROM store_customers ORDER BY created_on DESC NULLS LAST, id NULLS FIRST
