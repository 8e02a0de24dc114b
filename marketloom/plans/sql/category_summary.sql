SELECT
    category,
    avg(product_mass_kg) AS mean_product_mass,
    avg(volume_litres) AS mean_product_volume_litres,
    avg(review_score) AS mean_review_score,
    avg(wait_time) AS mean_wait_time,
    sum(n_orders)::BIGINT AS total_orders,
    sum(n_items_sold)::BIGINT AS total_items_sold,
    avg(share_of_one_stars) AS mean_share_of_one_stars,
    avg(share_of_five_stars) AS mean_share_of_five_stars,
    avg(p.mean_price) AS mean_price,
    avg(p.mean_price) * sum(n_items_sold) AS total_revenue
FROM $product_training p
WHERE category IS NOT NULL
GROUP BY category
