WITH cells AS (
    SELECT 'order_training' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM $order_training
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'product_training' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM $product_training
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'category_summary' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM $category_summary
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'seller_training' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM $seller_training
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'review_training' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::TEXT, 'type': typeof(COLUMNS(*))} FROM $review_training
        )
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell.text) AS null_count,
    CASE
        WHEN any_value(cell.type) IN ('INTEGER', 'BIGINT', 'DOUBLE')
        THEN coalesce(sum(try_cast(cell.text AS DOUBLE)), 0)
    END AS value_sum
FROM cells
GROUP BY table_name, column_name
