SELECT * FROM $order_training JOIN $order_distance USING (order_id)
