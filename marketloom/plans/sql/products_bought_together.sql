WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
)
SELECT
    a.product_id,
    b.product_id AS other_product_id,
    count(*) AS pair_orders,
    a.orders AS product_orders,
    b.orders AS other_orders,
    count(*) / a.orders AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM held) / b.orders AS lift
FROM held a
JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
