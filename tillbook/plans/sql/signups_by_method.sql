SELECT c.account_creation_method, count(DISTINCT c.id) AS signup_count
FROM store_customers c
WHERE year(c.created_on) = 2021
GROUP BY ALL
