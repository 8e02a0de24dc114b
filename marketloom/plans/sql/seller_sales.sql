SELECT
    seller_id,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(order_item_id), 0)::BIGINT AS total_items_sold,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    total_items_sold / order_count AS items_per_order,
    revenue / order_count AS revenue_per_order
FROM $seller_items
GROUP BY seller_id
