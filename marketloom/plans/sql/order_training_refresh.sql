WITH market_orders AS $orders_upsert
SELECT *, order_id IN (SELECT order_id FROM order_updates) AS refreshed
FROM $order_training
