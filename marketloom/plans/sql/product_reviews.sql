SELECT
    product_id,
    avg(dim_is_five_star) AS share_of_five_stars,
    avg(dim_is_one_star) AS share_of_one_stars,
    avg(review_score) AS review_score
FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
JOIN $order_review_features USING (order_id)
GROUP BY product_id
