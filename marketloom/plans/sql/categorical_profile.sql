WITH cells (feature, value) AS (
    SELECT 'order_status', order_status FROM market_orders
    UNION ALL SELECT 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'seller_city', seller_city FROM sellers
    UNION ALL SELECT 'seller_state', seller_state FROM sellers
    UNION ALL SELECT 'customer_city', customer_city FROM customers
    UNION ALL SELECT 'customer_state', customer_state FROM customers
)
SELECT
    feature,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value))::INTEGER AS value_rank,
    value AS feature_value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
    (SELECT count(*) FROM cells n WHERE n.feature = c.feature AND n.value IS NULL) AS null_count,
    count(*) OVER (PARTITION BY feature) AS distinct_count
FROM cells c
WHERE value IS NOT NULL
GROUP BY feature, value
QUALIFY value_rank <= 10
