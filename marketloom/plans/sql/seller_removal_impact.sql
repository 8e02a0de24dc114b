SELECT
    category,
    count(DISTINCT seller_id) AS seller_count,
    count(DISTINCT seller_id) FILTER (profit < 0) AS sellers_dropped,
    count(DISTINCT product_id) AS product_count,
    product_count - count(DISTINCT product_id) FILTER (coalesce(profit, 0) >= 0) AS products_lost,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(price) FILTER (profit < 0), 0)::DOUBLE AS revenue_lost
FROM $categorised_items
LEFT JOIN $seller_profits USING (seller_id)
GROUP BY category
