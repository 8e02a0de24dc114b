SELECT
    seller_id,
    avg(wait_time) AS wait_time,
    avg(expected_wait_time) AS expected_wait_time,
    avg(signed_delay) AS delay_vs_expected,
    avg(seller_to_carrier) AS seller_to_carrier,
    avg(carrier_to_customer) AS carrier_to_customer
FROM $seller_items
WHERE order_status = 'delivered'
GROUP BY seller_id
