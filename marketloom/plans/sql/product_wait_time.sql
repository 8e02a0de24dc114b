SELECT product_id, avg(wait_time) AS wait_time
FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
JOIN $order_timedeltas USING (order_id)
GROUP BY product_id
