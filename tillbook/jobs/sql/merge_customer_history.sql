WITH events AS (
    (SELECT DISTINCT ON (id) * RENAME (id AS customer_id), 'upsert' AS op
     FROM store_customers WHERE id IS NOT NULL ORDER BY ALL DESC NULLS LAST)
    UNION ALL BY NAME
    (SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_updates ORDER BY update_id DESC)
),
effective AS (
    SELECT
        *,
        (loyalty_program, created_on, account_creation_method, marketing_channel, country_code)
            AS account
    FROM events
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY op = 'delete'
        OR lag(op, 1, 'delete') OVER timeline = 'delete'
        OR lag(account) OVER timeline IS DISTINCT FROM account
)
SELECT
    customer_id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    loyalty_program,
    created_on,
    account_creation_method,
    marketing_channel,
    country_code
FROM effective
QUALIFY op <> 'delete'
