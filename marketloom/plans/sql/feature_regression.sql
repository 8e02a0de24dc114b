WITH fit AS (
    SELECT
        count(*) AS n_rows,
        avg(wait_time) AS mean_wait,
        regr_intercept(review_score, wait_time) AS intercept,
        regr_slope(review_score, wait_time) AS slope,
        regr_r2(review_score, wait_time) AS r_squared,
        regr_sxx(review_score, wait_time) AS sxx,
        regr_syy(review_score, wait_time) * (1 - r_squared) / (n_rows - 2) AS noise
    FROM $order_training
    HAVING n_rows > 2 AND count(DISTINCT wait_time) > 1 AND count(DISTINCT review_score) > 1
)
SELECT
    'intercept' AS term,
    intercept AS coefficient,
    sqrt(noise * (1 / n_rows + mean_wait ** 2 / sxx)) AS std_error,
    r_squared,
    n_rows
FROM fit
UNION ALL
SELECT 'wait_time', slope, sqrt(noise / sxx), r_squared, n_rows FROM fit
