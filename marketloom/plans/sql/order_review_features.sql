SELECT
    order_id,
    CASE WHEN review_score = 5 THEN 1 ELSE 0 END AS dim_is_five_star,
    CASE WHEN review_score = 1 THEN 1 ELSE 0 END AS dim_is_one_star,
    review_score,
    CASE
        WHEN review_comment_title IS NULL AND review_comment_message IS NULL THEN 'no review'
        ELSE concat(review_comment_title, review_comment_message)
    END AS review_all
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_idx) = 1
