SELECT
    c.marketing_channel,
    round(100 * sum(c.loyalty_program) / count(c.loyalty_program)) / 100 AS loyalty_signup_rate,
    sum(c.loyalty_program)::BIGINT AS loyalty_signup_count
FROM store_customers c
GROUP BY ALL
