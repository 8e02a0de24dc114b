WITH delivered AS (SELECT * FROM $order_days WHERE order_status = 'delivered'),
cells (feature, value, width) AS (
    SELECT 'wait_time', wait_time, 1 FROM delivered
    UNION ALL SELECT 'signed_delay', signed_delay, 1 FROM delivered
    UNION ALL SELECT 'price', price, 10 FROM order_items
    UNION ALL SELECT 'freight_value', freight_value, 5 FROM order_items
    UNION ALL
    SELECT 'length_review', coalesce(length(review_comment_message), 0), 20 FROM order_reviews
)
SELECT
    feature,
    (floor(value / width) * width)::BIGINT AS bin_start,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY feature ORDER BY bin_start)
        / sum(count(*)) OVER (PARTITION BY feature) AS cumulative_share
FROM cells
WHERE value IS NOT NULL
GROUP BY feature, bin_start
