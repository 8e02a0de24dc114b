WITH dated AS (
    SELECT *, max(order_purchase_timestamp) OVER () AS latest
    FROM market_orders
    WHERE order_purchase_timestamp IS NOT NULL
),
of_orders AS (
    SELECT
        customer_id,
        min(order_purchase_timestamp) AS first_order,
        max(order_purchase_timestamp) AS last_order,
        date_diff('microsecond', last_order, max(latest)) / 86400e6 AS recency_days,
        count(*) AS order_count,
        avg(review_score) AS review_score,
        avg(dim_is_one_star) AS share_of_one_stars,
        avg(dim_is_five_star) AS share_of_five_stars,
        avg(wait_time) AS wait_time,
        avg(delay_vs_expected) AS delay_vs_expected
    FROM dated
    LEFT JOIN $order_review_features USING (order_id)
    LEFT JOIN $order_timedeltas USING (order_id)
    GROUP BY customer_id
),
of_items AS (
    SELECT
        customer_id,
        count(order_items.order_id) AS item_rows,
        count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(price), 0)::DOUBLE AS revenue,
        coalesce(sum(freight_value), 0)::DOUBLE AS freight_value
    FROM dated
    LEFT JOIN order_items USING (order_id)
    GROUP BY customer_id
)
SELECT
    customer_id, customer_city, customer_state, first_order, last_order, recency_days, order_count,
    item_rows, seller_count, revenue, freight_value, review_score, share_of_one_stars,
    share_of_five_stars, wait_time, delay_vs_expected
FROM of_orders
JOIN of_items USING (customer_id)
LEFT JOIN customers USING (customer_id)
