SELECT round(100 * sum(c.loyalty_program) / count(c.loyalty_program)) / 100 AS loyalty_program_perc
FROM store_customers c
WHERE year(c.created_on) = 2022 AND c.account_creation_method = 'tablet'
