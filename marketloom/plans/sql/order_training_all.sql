SELECT *
FROM $order_timedeltas_all
JOIN $order_review_features USING (order_id)
JOIN $order_num_items USING (order_id)
JOIN $order_num_sellers USING (order_id)
JOIN $order_revenue_freight USING (order_id)
WHERE COLUMNS(*) IS NOT NULL
