SELECT
    product_id,
    count(DISTINCT order_id) AS n_orders,
    count(order_item_id) AS n_items_sold,
    avg(price) AS mean_price,
    coalesce(sum(price), 0)::DOUBLE AS total_revenue
FROM products
LEFT JOIN order_items USING (product_id)
GROUP BY product_id
