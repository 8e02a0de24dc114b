SELECT
    d.*,
    s.order_count AS order_count_x,
    s.* EXCLUDE (seller_id, order_count),
    one_star,
    five_star,
    review_score,
    r.order_count AS order_count_y,
    share_of_one_stars,
    share_of_five_stars,
    seller_city,
    seller_state,
    t.* EXCLUDE (seller_id)
FROM $seller_active_dates d
LEFT JOIN $seller_sales s USING (seller_id)
LEFT JOIN $seller_reviews r USING (seller_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN $seller_timedeltas t USING (seller_id)
