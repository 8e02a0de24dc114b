SELECT
    seller_id,
    min(order_purchase_timestamp) AS first_order,
    max(order_purchase_timestamp) AS last_order,
    round_even(date_diff('microsecond', first_order, last_order) / (30 * 86400e6) + 1, 0)
        AS months_on_platform
FROM $seller_items
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY seller_id
