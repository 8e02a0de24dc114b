-- Every cell of the profiled numeric columns, with NaN as null.
SELECT feature, CASE WHEN NOT isnan(value) THEN value END AS value
FROM (
    FROM (SELECT COLUMNS(['order_item_id', 'price', 'freight_value'])::DOUBLE FROM order_items)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT 'review_score', review_score FROM order_reviews
    UNION ALL
    FROM (SELECT COLUMNS(* EXCLUDE (product_id, product_category_name))::DOUBLE FROM products)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT wait_time, expected_wait_time, delay_vs_expected FROM $order_timedeltas_all)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
