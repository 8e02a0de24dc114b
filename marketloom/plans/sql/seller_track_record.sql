WITH sales AS (
    SELECT DISTINCT
        order_id,
        seller_id,
        order_status,
        order_purchase_timestamp AS bought,
        order_delivered_customer_date AS received,
        wait_time,
        signed_delay
    FROM $seller_items
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    sale.order_id,
    sale.seller_id,
    count(past.order_id) AS prior_deliveries,
    count(*) FILTER (past.signed_delay > 0) AS prior_late,
    avg(past.wait_time) AS prior_wait_time,
    count(*) FILTER (past.received >= sale.bought - INTERVAL 90 DAYS) AS recent_deliveries
FROM sales sale
LEFT JOIN (SELECT * FROM sales WHERE order_status = 'delivered' AND received >= bought) past
    ON past.seller_id = sale.seller_id AND past.received < sale.bought
GROUP BY sale.order_id, sale.seller_id
