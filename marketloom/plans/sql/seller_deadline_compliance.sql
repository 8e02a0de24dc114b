SELECT
    seller_id,
    count(*) AS order_count,
    count(*) FILTER (overrun > 0) AS missed_deadlines,
    missed_deadlines / order_count AS missed_share,
    avg(overrun) FILTER (overrun > 0) AS mean_overrun_days,
    count(*) FILTER (signed_delay > 0 AND overrun > 0) AS late_after_miss,
    count(*) FILTER (signed_delay > 0 AND overrun <= 0) AS late_without_miss
FROM (
    SELECT
        seller_id,
        order_id,
        signed_delay,
        max(date_diff('microsecond', shipping_limit_date, order_delivered_carrier_date))
            / 86400e6 AS overrun
    FROM $seller_items
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
WHERE overrun IS NOT NULL
GROUP BY seller_id
