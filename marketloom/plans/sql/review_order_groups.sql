WITH RECURSIVE links AS (SELECT DISTINCT order_id, review_id FROM order_reviews),
reach (order_id, other) AS (
    SELECT order_id, order_id FROM links
    UNION
    SELECT reach.order_id, b.order_id
    FROM reach
    JOIN links a ON a.order_id = reach.other
    JOIN links b ON b.review_id = a.review_id
)
SELECT
    reach.order_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_orders,
    count(DISTINCT review_id) AS group_reviews
FROM reach
JOIN links ON links.order_id = other
GROUP BY reach.order_id
