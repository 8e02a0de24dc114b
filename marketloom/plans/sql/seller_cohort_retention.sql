WITH sales AS (
    SELECT
        *,
        date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY seller_id))::DATE
            AS cohort_month
    FROM $seller_items
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_purchase_timestamp)::INTEGER AS months_since,
    count(DISTINCT seller_id) AS active_sellers,
    cohort_size,
    active_sellers / cohort_size AS retention,
    coalesce(sum(price), 0)::DOUBLE AS revenue
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT seller_id) AS cohort_size FROM sales GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
