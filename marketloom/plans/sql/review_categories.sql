SELECT DISTINCT review_id, order_id, category AS product_category_name
FROM order_items
LEFT JOIN $product_listing USING (product_id)
LEFT JOIN order_reviews USING (order_id)
