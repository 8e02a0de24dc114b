WITH keys (table_name, column_name, target, value) AS (
    SELECT 'market_orders', 'order_id', NULL, order_id FROM market_orders
    UNION ALL SELECT 'order_reviews', 'review_id', NULL, review_id FROM order_reviews
    UNION ALL SELECT 'products', 'product_id', NULL, product_id FROM products
    UNION ALL SELECT 'sellers', 'seller_id', NULL, seller_id FROM sellers
    UNION ALL SELECT 'customers', 'customer_id', NULL, customer_id FROM customers
    UNION ALL
    SELECT 'product_category_name_translation', 'product_category_name', NULL, product_category_name
    FROM product_category_name_translation
    UNION ALL SELECT 'geolocation', NULL, NULL, geolocation_zip_code_prefix::TEXT FROM geolocation
    UNION ALL SELECT 'order_items', 'order_id', 'market_orders', order_id FROM order_items
    UNION ALL SELECT 'order_reviews', 'order_id', 'market_orders', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id FROM order_items
    UNION ALL SELECT 'market_orders', 'customer_id', 'customers', customer_id FROM market_orders
    UNION ALL
    SELECT
        'products', 'product_category_name', 'product_category_name_translation',
        product_category_name
    FROM products
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation', seller_zip_code_prefix::TEXT
    FROM sellers
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', 'geolocation', customer_zip_code_prefix::TEXT
    FROM customers
),
checked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY table_name, column_name, value) AS copies,
        EXISTS (
            SELECT 1 FROM keys t
            WHERE t.table_name = k.target AND t.target IS NULL AND t.value = k.value
        ) AS has_target
    FROM keys k
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_keys,
    count(DISTINCT value) FILTER (copies > 1) AS repeated_keys,
    CASE WHEN target IS NOT NULL THEN count(value) FILTER (NOT has_target) END AS orphan_rows
FROM checked
WHERE column_name IS NOT NULL
GROUP BY table_name, column_name, target
