WITH o AS $order_days
SELECT order_id, 'no_purchase' AS fault, NULL::DOUBLE AS gap_days, order_status
FROM o WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'no_estimate', NULL, order_status
FROM o WHERE order_estimated_delivery_date IS NULL
UNION ALL
SELECT order_id, 'no_delivery', NULL, order_status
FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'carrier_before_purchase', -seller_to_carrier, order_status
FROM o WHERE seller_to_carrier < 0
UNION ALL
SELECT order_id, 'delivery_before_purchase', -wait_time, order_status
FROM o WHERE wait_time < 0
UNION ALL
SELECT order_id, 'delivery_before_carrier', -carrier_to_customer, order_status
FROM o WHERE carrier_to_customer < 0
UNION ALL
SELECT order_id, 'estimate_before_purchase', -expected_wait_time, order_status
FROM o WHERE expected_wait_time < 0
