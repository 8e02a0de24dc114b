SELECT
    order_id,
    wait_time,
    expected_wait_time,
    CASE WHEN signed_delay < 0 THEN 0 ELSE signed_delay END AS delay_vs_expected,
    order_status
FROM $order_days
