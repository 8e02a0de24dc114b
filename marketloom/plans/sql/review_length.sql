SELECT DISTINCT
    review_id,
    length(coalesce(review_comment_message, ''))::INTEGER AS length_review,
    review_score
FROM order_reviews
