WITH members AS (
    SELECT category, wait_time AS x, review_score AS y
    FROM $order_training
    JOIN (SELECT DISTINCT order_id, category FROM $categorised_items) USING (order_id)
)
SELECT *
FROM (SELECT category, count(*) AS n_rows FROM members GROUP BY category)
LEFT JOIN (
    SELECT
        category,
        regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope,
        sqrt(abs(regr_syy(y, x) - slope * regr_sxy(y, x)) / (count(*) - 2) / regr_sxx(y, x))
            AS slope_std_error,
        CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
    FROM members
    GROUP BY category
    HAVING count(*) > 2 AND count(DISTINCT x) > 1
) USING (category)
