-- Each seller's exact profit at the standard rates.
SELECT seller_id, 0.10 * sales + 20 * months_on_platform::INTEGER - 100 * one_star AS profit
FROM $seller_active_dates
JOIN $seller_reviews USING (seller_id)
JOIN (SELECT seller_id, coalesce(sum(price), 0) AS sales FROM $seller_items GROUP BY seller_id)
    USING (seller_id)
