SELECT
    order_id,
    CASE
        WHEN o.order_id IS NULL THEN 'unlisted'
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
        WHEN r.order_id IS NULL THEN 'no_review'
        WHEN i.order_id IS NULL THEN 'no_items'
        WHEN wait_time IS NULL OR expected_wait_time IS NULL THEN 'missing_time'
        WHEN review_score IS NULL THEN 'missing_score'
    END AS reason,
    coalesce(i.revenue, 0) AS revenue
FROM (
    SELECT order_id FROM market_orders
    UNION SELECT order_id FROM order_items
    UNION SELECT order_id FROM order_reviews
)
LEFT JOIN $order_days o USING (order_id)
LEFT JOIN $order_review_features r USING (order_id)
LEFT JOIN $order_revenue_freight i USING (order_id)
WHERE reason IS NOT NULL
