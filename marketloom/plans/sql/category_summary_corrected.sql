SELECT s.* REPLACE (coalesce(orders, 0) AS total_orders, coalesce(sales, 0) AS total_revenue)
FROM $category_summary s
LEFT JOIN (
    SELECT category, count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS sales
    FROM $categorised_items
    GROUP BY category
) USING (category)
