SELECT sum(c.loyalty_program)::BIGINT AS loyalty_count
FROM store_customers c
WHERE year(c.created_on) = 2022 AND c.account_creation_method IN ('mobile', 'desktop')
