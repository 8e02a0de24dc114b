SELECT
    order_id,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::DOUBLE AS freight_value
FROM order_items
GROUP BY order_id
