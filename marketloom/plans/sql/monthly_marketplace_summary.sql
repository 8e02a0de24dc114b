WITH o AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM $order_days
    WHERE order_purchase_timestamp IS NOT NULL
),
sales AS (
    SELECT
        purchase_month,
        count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price), 0)::DOUBLE AS revenue,
        coalesce(sum(freight_value), 0)::DOUBLE AS freight_value
    FROM o LEFT JOIN order_items USING (order_id)
    GROUP BY purchase_month
)
SELECT
    purchase_month,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    seller_count,
    revenue,
    freight_value,
    count(*) FILTER (order_status = 'delivered') AS delivered_count,
    count(*) FILTER (order_status = 'delivered' AND signed_delay > 0) AS late_count,
    avg(wait_time) FILTER (order_status = 'delivered') AS mean_wait_time,
    avg(review_score) AS mean_review_score
FROM o
LEFT JOIN $order_review_features USING (order_id)
JOIN sales USING (purchase_month)
GROUP BY ALL
