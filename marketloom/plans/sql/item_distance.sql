SELECT order_id, seller_id, distance_km FROM $item_routes WHERE distance_km IS NOT NULL
