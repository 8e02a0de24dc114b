SELECT o.* REPLACE (counted.number_of_items AS number_of_items)
FROM $order_training o
JOIN $order_num_items_corrected counted USING (order_id)
