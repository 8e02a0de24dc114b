WITH sales AS (
    SELECT
        seller_id,
        order_id,
        date_trunc('month', order_purchase_timestamp) AS sold_in,
        review_score,
        sum(price) AS amount
    FROM $seller_items
    LEFT JOIN $order_review_features USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT
        seller_id,
        unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH))::DATE
            AS purchase_month
    FROM sales
    GROUP BY seller_id
)
SELECT
    m.seller_id,
    purchase_month,
    count(*) FILTER (sold_in = purchase_month) AS order_count,
    coalesce(sum(amount) FILTER (sold_in = purchase_month), 0)::DOUBLE AS revenue,
    revenue - lag(revenue) OVER (PARTITION BY m.seller_id ORDER BY purchase_month)
        AS revenue_change,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_3m,
    avg(review_score) AS review_score_3m
FROM months m
LEFT JOIN sales s
    ON s.seller_id = m.seller_id AND date_diff('month', sold_in, purchase_month) BETWEEN 0 AND 2
GROUP BY m.seller_id, purchase_month
