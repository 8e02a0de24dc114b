-- Every order with the signed spans between its milestones, in days.
SELECT
    *,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)
        / 86400e6 AS wait_time,
    date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date)
        / 86400e6 AS expected_wait_time,
    date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)
        / 86400e6 AS signed_delay,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_carrier_date)
        / 86400e6 AS seller_to_carrier,
    date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)
        / 86400e6 AS carrier_to_customer
FROM market_orders
