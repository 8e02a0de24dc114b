SELECT
    ceil(delay_vs_expected)::INTEGER AS days_late,
    count(*) AS order_count,
    avg(review_score) AS mean_review_score,
    avg(dim_is_one_star) AS share_of_one_stars,
    avg(dim_is_five_star) AS share_of_five_stars
FROM $order_timedeltas
JOIN $order_review_features USING (order_id)
WHERE delay_vs_expected IS NOT NULL AND review_score IS NOT NULL
GROUP BY days_late
