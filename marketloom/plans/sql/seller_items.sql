-- The item rows that have a seller and a listed order, with that order's columns.
SELECT * FROM order_items JOIN $order_days USING (order_id) WHERE seller_id IS NOT NULL
