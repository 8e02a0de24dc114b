SELECT order_id, avg(distance_km) AS distance_km FROM $item_distance GROUP BY order_id
