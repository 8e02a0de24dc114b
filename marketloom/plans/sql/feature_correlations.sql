WITH features (name) AS (
    SELECT unnest([
        'wait_time', 'expected_wait_time', 'delay_vs_expected', 'review_score', 'number_of_items',
        'number_of_sellers', 'revenue', 'freight_value', 'distance_km'
    ])
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
            + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mean_rank
    FROM (
        UNPIVOT $order_training_distance
        ON COLUMNS(* EXCLUDE (order_id, order_status, review_all)) INTO NAME feature VALUE value
    )
)
SELECT
    one.name AS feature_a,
    other.name AS feature_b,
    count(a.order_id) AS n_rows,
    nullif(corr(a.value, b.value), 'NaN') AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
FROM features one
JOIN features other ON one.name < other.name
LEFT JOIN ranked a ON a.feature = one.name
LEFT JOIN ranked b ON b.feature = other.name AND b.order_id = a.order_id
GROUP BY one.name, other.name
