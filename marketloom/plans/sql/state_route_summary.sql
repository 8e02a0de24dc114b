SELECT
    seller_state,
    customer_state,
    count(*) AS item_rows,
    count(DISTINCT order_id) AS order_count,
    avg(freight_value) AS mean_freight,
    avg(wait_time) AS mean_wait_time,
    avg((signed_delay > 0)::INTEGER) AS late_share,
    avg(distance_km) AS mean_distance_km
FROM $item_routes
WHERE order_status = 'delivered' AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
