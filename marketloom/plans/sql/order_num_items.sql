SELECT order_id, coalesce(sum(order_item_id), 0)::BIGINT AS number_of_items
FROM order_items
GROUP BY order_id
