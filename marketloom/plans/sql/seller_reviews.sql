SELECT
    seller_id,
    count(*) FILTER (r.review_score = 1) AS one_star,
    count(*) FILTER (r.review_score = 5) AS five_star,
    avg(r.review_score) AS review_score,
    count(*) AS order_count,
    one_star / order_count AS share_of_one_stars,
    five_star / order_count AS share_of_five_stars
FROM $seller_items
LEFT JOIN order_reviews r USING (order_id)
GROUP BY seller_id
