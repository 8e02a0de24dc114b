SELECT *
FROM $product_listing
LEFT JOIN $product_reviews USING (product_id)
LEFT JOIN $product_sales_corrected USING (product_id)
LEFT JOIN $product_wait_time USING (product_id)
