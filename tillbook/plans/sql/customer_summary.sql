WITH lifetime AS (
    SELECT
        c.id AS customer_id,
        count(DISTINCT o.id) AS order_count,
        ifnull(sum(o.usd_price), 0)::DOUBLE AS total_sales,
        min(o.purchase_ts) AS first_purchase,
        max(o.purchase_ts) AS last_purchase,
        count(DISTINCT r.order_id) AS refunded_orders
    FROM (SELECT DISTINCT id FROM store_customers WHERE id IS NOT NULL) c
    LEFT JOIN store_orders o ON o.customer_id = c.id
    LEFT JOIN (SELECT DISTINCT order_id FROM order_status WHERE refund_ts IS NOT NULL) r
        ON r.order_id = o.id
    GROUP BY c.id
),
favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, product_name AS top_product
    FROM store_orders
    WHERE product_name IS NOT NULL
    GROUP BY customer_id, product_name
    ORDER BY count(*) DESC, product_name
)
SELECT lifetime.*, top_product, rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM lifetime LEFT JOIN favourites USING (customer_id)
