SELECT
    d.*,
    s.order_count AS order_count_x,
    s.* EXCLUDE (seller_id, order_count),
    coalesce(one_star, 0) AS one_star,
    coalesce(five_star, 0) AS five_star,
    review_score,
    coalesce(r.order_count, 0) AS order_count_y,
    share_of_one_stars,
    share_of_five_stars,
    seller_city,
    seller_state,
    t.* EXCLUDE (seller_id)
FROM $seller_active_dates d
LEFT JOIN $seller_sales_corrected s USING (seller_id)
LEFT JOIN $seller_reviews_corrected r USING (seller_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN $seller_timedeltas t USING (seller_id)
