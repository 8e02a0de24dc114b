SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_id))::INTEGER
        AS product_rank,
    product_id,
    sales::DOUBLE AS revenue,
    n_orders,
    sales / nullif(sum(sales) OVER (PARTITION BY category), 0) AS revenue_share,
    review_score
FROM (
    SELECT
        category, product_id, coalesce(sum(price), 0) AS sales, count(DISTINCT order_id) AS n_orders
    FROM $categorised_items
    GROUP BY category, product_id
)
LEFT JOIN $product_reviews USING (product_id)
QUALIFY product_rank <= 10
