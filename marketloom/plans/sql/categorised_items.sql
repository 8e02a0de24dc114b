-- The item rows whose product has an English category.
SELECT order_items.*, category
FROM order_items
JOIN $product_listing USING (product_id)
WHERE category IS NOT NULL
