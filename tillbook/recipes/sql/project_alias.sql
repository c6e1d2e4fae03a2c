SELECT id AS customer_id, created_on AS signed_up_on, marketing_channel AS won_through
FROM store_customers
