SELECT
    c.id AS customer_id,
    c.loyalty_program AS customer_loyalty_status,
    c.created_on AS customer_account_created_date
FROM store_customers c
WHERE c.account_creation_method IN ('desktop', 'mobile')
