SELECT
    category,
    review_score,
    count(*) AS review_count,
    avg((characters > 0)::INTEGER) AS share_with_message,
    avg(characters) AS mean_length,
    median(characters) AS median_length
FROM (SELECT *, coalesce(length(review_comment_message), 0) AS characters FROM $original_reviews)
JOIN (
    SELECT DISTINCT review_id, category FROM order_reviews JOIN $categorised_items USING (order_id)
) USING (review_id)
WHERE review_score IS NOT NULL
GROUP BY category, review_score
